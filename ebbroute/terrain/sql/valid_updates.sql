-- Each valid new reading once, with its cell.
SELECT DISTINCT ON (update_id) *,
    floor(256 * lat)::BIGINT AS cell_row, floor(256 * lon)::BIGINT AS cell_col
FROM elevation_updates
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND elevation BETWEEN -500 AND 9000
