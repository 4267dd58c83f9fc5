-- Each two consecutive entries of a current way, with their nodes where these are located.
-- uses: current_elements, located_nodes
SELECT w.id, a.id AS a, a.lat AS a_lat, a.lon AS a_lon, b.id AS b, b.lat AS b_lat, b.lon AS b_lon,
    sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS length,
    coalesce(a.elevation <= 12 OR b.elevation <= 12, false) AS flooded
FROM (
    SELECT id, unnest(nds[:-2]).ref AS start, unnest(nds[2:]).ref AS stop
    FROM current_elements WHERE type = 'way' AND len(nds) > 1
) w
LEFT JOIN located_nodes a ON a.id = w.start
LEFT JOIN located_nodes b ON b.id = w.stop
