-- The samples on the globe at a possible height, with their cell.
SELECT *, floor(256 * lat)::BIGINT AS cell_row, floor(256 * lon)::BIGINT AS cell_col
FROM elevation_samples
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND elevation BETWEEN -500 AND 9000
