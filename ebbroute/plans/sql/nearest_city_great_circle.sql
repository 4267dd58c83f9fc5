-- uses: place_register, place_city_pairs
SELECT id, destination_id, distance_km, coalesce(choice > 1, false) AS differs_from_planar
FROM place_register LEFT JOIN place_city_pairs USING (id)
WHERE unsafe
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance_km * 1e6), destination_id) = 1
