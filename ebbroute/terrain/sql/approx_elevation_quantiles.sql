-- uses: valid_samples
WITH squares AS (
    SELECT floor(lat)::INTEGER AS square_lat, floor(lon)::INTEGER AS square_lon,
        count(*) AS samples, list(elevation ORDER BY elevation) AS heights
    FROM valid_samples
    GROUP BY ALL
)
SELECT square_lat, square_lon, samples, heights[(samples + 9) // 10] AS p10,
    heights[(samples + 1) // 2] AS p50, heights[(9 * samples + 9) // 10] AS p90
FROM squares
