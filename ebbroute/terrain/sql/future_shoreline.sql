-- uses: adjacent_cells
SELECT cell_row, cell_col, elevation,
    (count(*) FILTER (next_elevation <= 12))::INTEGER AS flooded_sides,
    (4 - count(*))::INTEGER AS unknown_sides, min(next_elevation) AS lowest_neighbour
FROM adjacent_cells
WHERE elevation > 12
GROUP BY ALL
HAVING flooded_sides > 0
