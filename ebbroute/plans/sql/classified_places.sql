-- Per run, each extracted place once per role that it has.
-- uses: runs, places_extracted
WITH cells AS (
    SELECT run_id, floor(256 * lat) AS cell_row, floor(256 * lon) AS cell_col,
        avg(elevation) AS elevation
    FROM runs JOIN elevation_samples
        ON lat > lat_min AND lat < lat_max AND lon > lon_min AND lon < lon_max
    GROUP BY ALL
),
places AS (
    SELECT r.run_id, r.sea_level, p.*, g.elevation
    FROM runs r CROSS JOIN places_extracted p
    LEFT JOIN cells g ON g.run_id = r.run_id
        AND g.cell_row = floor(256 * p.lat) AND g.cell_col = floor(256 * p.lon)
)
SELECT 'safe_city' AS role, * FROM places WHERE city AND elevation > sea_level
UNION ALL
SELECT 'unsafe', * FROM places WHERE NOT harbour AND elevation <= sea_level
UNION ALL
SELECT 'harbour', * FROM places WHERE harbour
