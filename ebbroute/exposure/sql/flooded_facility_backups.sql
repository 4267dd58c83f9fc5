-- uses: located_nodes
WITH facilities AS (
    SELECT id, tags['amenity'] AS amenity, elevation, lat, lon
    FROM located_nodes
    WHERE amenity IN ('hospital', 'clinic', 'pharmacy', 'school', 'shelter', 'fire_station', 'fuel')
)
SELECT f.id, f.amenity, f.elevation, b.id AS backup_id,
    sqrt((f.lat - b.lat) * (f.lat - b.lat) + (f.lon - b.lon) * (f.lon - b.lon)) AS distance
FROM facilities f LEFT JOIN facilities b ON b.amenity = f.amenity AND b.elevation > 12
WHERE f.elevation <= 12
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY distance, b.id) = 1
