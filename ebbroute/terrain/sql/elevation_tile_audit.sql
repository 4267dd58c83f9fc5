WITH assessed AS (
    SELECT *,
        if(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND elevation BETWEEN -500 AND 9000,
            elevation, NULL) AS valid,
        count(DISTINCT valid) OVER (PARTITION BY tile_id, lat, lon) AS heights
    FROM elevation_samples
)
SELECT tile_id, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM elevation_samples) AS row_share,
    count(*) - count(elevation) AS null_rows,
    count(elevation) - count(valid) AS invalid_rows,
    count(*) - count(DISTINCT (lat, lon, elevation)) AS repeated_rows,
    count(DISTINCT (lat, lon)) FILTER (heights > 1) AS conflicting_positions,
    min(valid) AS min_elevation, max(valid) AS max_elevation
FROM assessed
GROUP BY tile_id
