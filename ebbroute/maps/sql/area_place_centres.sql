-- uses: current_elements, located_nodes, terrain_grid
WITH outlines AS (SELECT * FROM current_elements WHERE type = 'way' AND is_place),
corners AS (SELECT DISTINCT id, unnest(nds).ref AS node FROM outlines),
centres AS (
    SELECT w.id, w.name, w.population, w.harbour,
        count(n.id) AS points, avg(n.lat) AS lat, avg(n.lon) AS lon
    FROM outlines w
    LEFT JOIN corners c ON c.id = w.id
    LEFT JOIN located_nodes n ON n.id = c.node
    GROUP BY ALL
)
SELECT c.*, g.elevation
FROM centres c
LEFT JOIN terrain_grid g ON g.cell_row = floor(256 * c.lat) AND g.cell_col = floor(256 * c.lon)
