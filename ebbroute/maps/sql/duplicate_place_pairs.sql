-- uses: current_elements
WITH named AS (
    SELECT id, lat, lon, lower(trim(nfc_normalize(name), ' ')) AS name
    FROM current_elements
    WHERE type = 'node' AND located AND is_place AND place_class != 'other'
)
SELECT a.id AS id_a, b.id AS id_b, a.name,
    sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
FROM named a JOIN named b ON a.name = b.name AND a.id < b.id
WHERE a.name != '' AND distance <= 0.01
