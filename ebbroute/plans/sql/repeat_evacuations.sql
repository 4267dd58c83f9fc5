-- uses: place_city_pairs, place_register
WITH options AS (
    SELECT o.*, c.elevation FROM place_city_pairs o JOIN place_register c ON c.id = o.destination_id
)
SELECT p.id, p.population, chosen.destination_id, chosen.elevation AS destination_elevation,
    lasting.destination_id AS lasting_id, lasting.distance - chosen.distance AS extra_distance
FROM place_register p
JOIN options chosen ON chosen.id = p.id AND chosen.choice = 1 AND chosen.elevation <= 25
LEFT JOIN options lasting ON lasting.id = p.id AND lasting.elevation > 25
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY lasting.choice) = 1
