-- uses: valid_updates
SELECT cell_row, cell_col, count(*) AS readings, avg(u.elevation) AS elevation,
    max(surveyed_at) AS last_surveyed, avg(u.elevation) <= 12 AS flooded
FROM valid_updates u
GROUP BY ALL
