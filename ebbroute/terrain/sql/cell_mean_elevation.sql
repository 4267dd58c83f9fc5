SELECT floor(256 * lat)::BIGINT AS cell_row, floor(256 * lon)::BIGINT AS cell_col,
    count(*) AS samples, avg(elevation) AS elevation
FROM elevation_samples
WHERE lat > -90 AND lat < 90 AND lon > -180 AND lon < 180
GROUP BY ALL
