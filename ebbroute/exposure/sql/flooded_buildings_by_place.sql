-- uses: current_elements, located_nodes, place_register
WITH settlements AS (FROM place_register WHERE place_class != 'other'),
pairs AS NOT MATERIALIZED (
    SELECT w.id AS building, n.elevation AS ground, p.id,
        sqrt((n.lat - p.lat) * (n.lat - p.lat) + (n.lon - p.lon) * (n.lon - p.lon)) AS distance
    FROM current_elements w JOIN located_nodes n ON n.id = w.nds[1].ref CROSS JOIN settlements p
    WHERE w.type = 'way' AND w.tags['building'] != 'no'
),
closest AS (SELECT building, min(distance) AS distance FROM pairs GROUP BY building),
owned AS (
    SELECT building, ground, min(id) AS id
    FROM pairs SEMI JOIN closest USING (building, distance) GROUP BY ALL
)
SELECT id, unsafe, count(building) AS buildings, count(*) FILTER (ground <= 12) AS flooded_buildings,
    count(building) - count(ground) AS unknown_buildings
FROM settlements LEFT JOIN owned USING (id)
GROUP BY ALL
