SELECT floor(lat)::INTEGER AS square_lat, floor(lon)::INTEGER AS square_lon,
    count(*) AS row_count, count(DISTINCT tile_id) AS tiles,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM elevation_samples
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
