-- The current nodes on the globe, with the elevation of their cell.
-- uses: current_elements, terrain_grid
SELECT n.*, g.elevation
FROM current_elements n
LEFT JOIN terrain_grid g ON g.cell_row = floor(256 * n.lat) AND g.cell_col = floor(256 * n.lon)
WHERE n.type = 'node' AND n.located
