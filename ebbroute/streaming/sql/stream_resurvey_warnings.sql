-- uses: place_register, valid_updates
SELECT p.id, date_trunc('day', surveyed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start,
    p.safe_city, p.elevation AS old_elevation, count(*) AS readings, avg(u.elevation) AS new_elevation
FROM place_register p
JOIN valid_updates u ON u.cell_row = floor(256 * p.lat) AND u.cell_col = floor(256 * p.lon)
WHERE p.elevation > 12
GROUP BY ALL
HAVING new_elevation <= 12
