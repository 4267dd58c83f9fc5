-- The register's places once the edits are applied.
-- uses: merged_elements, terrain_grid
SELECT p.id, p.name, p.place_class, p.population, p.lat, p.lon, p.harbour, g.elevation
FROM merged_elements p
LEFT JOIN terrain_grid g ON g.cell_row = floor(256 * p.lat) AND g.cell_col = floor(256 * p.lon)
WHERE p.type = 'node' AND p.located AND p.is_place AND NOT p.deleted
