-- uses: terrain_grid
SELECT floor(cell_row / 256)::INTEGER AS square_lat, floor(cell_col / 256)::INTEGER AS square_lon,
    sum(area) AS land_km2, count(*) FILTER (elevation <= 12) AS flooded_cells,
    sum(if(elevation <= 12, area, 0)) AS flooded_km2,
    sum(area * greatest(12 - elevation, 0) / 1000) AS water_km3
FROM (
    SELECT *, (111.195 / 256) ** 2 * cos(radians((cell_row + 0.5) / 256)) AS area FROM terrain_grid
)
WHERE min_elevation != 0 OR max_elevation != 0
GROUP BY ALL
