-- uses: place_register
WITH RECURSIVE near AS (
    SELECT a.id, b.id AS other,
        sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
    FROM place_register a JOIN place_register b ON a.unsafe AND b.unsafe
    WHERE distance <= 0.01
),
counted AS (SELECT id, count(*) AS neighbours FROM near GROUP BY id),
near_core AS (FROM near WHERE other IN (SELECT id FROM counted WHERE neighbours >= 4)),
reached(core, start) AS (
    SELECT id, id FROM counted WHERE neighbours >= 4
    UNION
    SELECT other, start FROM reached JOIN near_core ON id = core
),
joined AS (SELECT id, first(other ORDER BY distance, other) AS core FROM near_core GROUP BY id)
SELECT id, neighbours,
    CASE WHEN neighbours >= 4 THEN 'core' WHEN core IS NULL THEN 'alone' ELSE 'border' END AS role,
    min(start) AS cluster_id
FROM counted LEFT JOIN joined USING (id) LEFT JOIN reached USING (core)
GROUP BY ALL
