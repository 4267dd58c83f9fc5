-- uses: edited_nodes, terrain_grid, place_register
SELECT e.id, e.version, e.name, e.population, g.elevation, c.id AS destination_id,
    sqrt((e.lat - c.lat) * (e.lat - c.lat) + (e.lon - c.lon) * (e.lon - c.lon)) AS distance
FROM edited_nodes e
JOIN terrain_grid g ON g.cell_row = floor(256 * e.lat) AND g.cell_col = floor(256 * e.lon)
LEFT JOIN place_register c ON c.safe_city AND c.id != e.id
WHERE e.located AND e.is_place AND NOT e.deleted AND NOT e.harbour AND g.elevation <= 12
QUALIFY row_number() OVER (PARTITION BY e.id, e.version ORDER BY distance, c.id) = 1
