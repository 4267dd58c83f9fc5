-- uses: valid_samples, valid_updates, terrain_grid
WITH winners AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY surveyed_at DESC, update_id DESC) = 1
),
merged AS (FROM winners UNION ALL BY NAME FROM valid_samples ANTI JOIN winners USING (lat, lon))
SELECT cell_row, cell_col, count(m.update_id) AS updated_positions, g.elevation AS old_elevation,
    count(*) AS samples, avg(m.elevation) AS new_elevation,
    coalesce((g.elevation <= 12) != (avg(m.elevation) <= 12), false) AS crossed
FROM merged m LEFT JOIN terrain_grid g USING (cell_row, cell_col)
GROUP BY cell_row, cell_col, g.elevation
HAVING updated_positions > 0
