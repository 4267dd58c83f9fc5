-- uses: valid_samples
WITH around AS (
    SELECT cell_row + north AS cell_row, cell_col + east AS cell_col, elevation
    FROM valid_samples, range(-1, 2) r(north), range(-1, 2) c(east)
), medians AS (
    SELECT cell_row, cell_col, quantile_disc(elevation, 0.5) AS m FROM around GROUP BY ALL
), ceilings AS (
    SELECT cell_row, cell_col, m, m + greatest(5, 5 * quantile_disc(abs(elevation - m), 0.5)) AS top
    FROM around JOIN medians USING (cell_row, cell_col)
    GROUP BY cell_row, cell_col, m
)
SELECT cell_row, cell_col, count(*) AS samples, count(*) FILTER (elevation > top) AS spikes,
    m AS median_elevation, avg(elevation) AS old_elevation,
    avg(elevation) FILTER (elevation <= top) AS new_elevation,
    (old_elevation > 12 AND new_elevation <= 12) IS TRUE AS newly_flooded
FROM valid_samples JOIN ceilings USING (cell_row, cell_col)
GROUP BY cell_row, cell_col, m
HAVING spikes > 0
