-- uses: valid_samples
SELECT k AS cells_per_degree, floor(k * lat)::BIGINT AS cell_row, floor(k * lon)::BIGINT AS cell_col,
    count(*) AS samples, avg(s.elevation) AS elevation, stddev_pop(s.elevation) AS spread,
    min(s.elevation) AS min_elevation, max(s.elevation) AS max_elevation
FROM (SELECT lat, lon, elevation, unnest([1, 4, 16, 64]) AS k FROM valid_samples) s
GROUP BY ALL
