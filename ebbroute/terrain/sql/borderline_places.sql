-- uses: place_register, valid_samples
SELECT p.id, p.name, p.population, p.elevation,
    count(*) AS samples, count(*) FILTER (s.elevation <= 12) AS flooded_samples,
    2 * count(*) FILTER ((s.elevation <= 12) != (p.elevation <= 12)) > count(*) AS outvoted
FROM place_register p
JOIN valid_samples s ON s.cell_row = floor(256 * p.lat) AND s.cell_col = floor(256 * p.lon)
GROUP BY ALL
HAVING min(s.elevation) <= 12 AND max(s.elevation) > 12
