-- uses: located_nodes
SELECT id, name, place_class, population, lat, lon, harbour, elevation,
    coalesce(place_class = 'city' AND elevation > 12, false) AS safe_city,
    coalesce(NOT harbour AND elevation <= 12, false) AS unsafe
FROM located_nodes
WHERE is_place
