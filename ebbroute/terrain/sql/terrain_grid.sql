-- uses: valid_samples
SELECT cell_row, cell_col, count(*) AS samples, avg(s.elevation) AS elevation,
    min(s.elevation) AS min_elevation, max(s.elevation) AS max_elevation
FROM valid_samples s
GROUP BY ALL
