-- Each cell of the grid with each of its up to four neighbours.
-- uses: terrain_grid
SELECT c.cell_row, c.cell_col, c.elevation,
    n.cell_row AS next_row, n.cell_col AS next_col, n.elevation AS next_elevation
FROM (SELECT *, unnest([1, -1, 0, 0]) AS north, unnest([0, 0, 1, -1]) AS east FROM terrain_grid) c
JOIN terrain_grid n ON n.cell_row = c.cell_row + c.north AND n.cell_col = c.cell_col + c.east
