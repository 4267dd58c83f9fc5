-- uses: place_register, terrain_grid
WITH high AS (
    SELECT *, (cell_row + 0.5) / 256 AS lat, (cell_col + 0.5) / 256 AS lon
    FROM terrain_grid WHERE elevation > 12
),
pairs AS NOT MATERIALIZED (
    SELECT u.id, h.cell_row, h.cell_col, h.elevation,
        sqrt((u.lat - h.lat) * (u.lat - h.lat) + (u.lon - h.lon) * (u.lon - h.lon)) AS distance
    FROM (FROM place_register WHERE unsafe) u CROSS JOIN high h
),
closest AS (
    FROM pairs SEMI JOIN (SELECT id, min(distance) AS distance FROM pairs GROUP BY id) USING (id, distance)
)
SELECT id, cell_row, cell_col, c.elevation, distance
FROM place_register LEFT JOIN closest c USING (id)
WHERE unsafe
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cell_row, cell_col) = 1
