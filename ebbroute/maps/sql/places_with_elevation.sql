-- uses: places_extracted, cell_mean_elevation
SELECT p.*, g.elevation
FROM places_extracted p
LEFT JOIN cell_mean_elevation g ON g.cell_row = floor(256 * p.lat) AND g.cell_col = floor(256 * p.lon)
