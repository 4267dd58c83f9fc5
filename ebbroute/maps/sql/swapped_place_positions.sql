-- uses: current_elements, valid_samples
WITH terrain AS (SELECT DISTINCT floor(16 * lat) AS y, floor(16 * lon) AS x FROM valid_samples)
SELECT id, name, population, lon AS proposed_lat, lat AS proposed_lon
FROM current_elements
SEMI JOIN terrain swapped ON swapped.y = floor(16 * lon) AND swapped.x = floor(16 * lat)
ANTI JOIN terrain own ON located AND own.y = floor(16 * lat) AND own.x = floor(16 * lon)
WHERE type = 'node' AND is_place AND lon BETWEEN -90 AND 90 AND lat BETWEEN -180 AND 180
