-- uses: current_elements, way_edges
SELECT w.id, tags['highway'] AS highway, count(length) AS segments,
    count(*) FILTER (flooded) AS flooded_segments, coalesce(sum(length), 0) AS total_length,
    coalesce(sum(length) FILTER (flooded), 0) AS flooded_length
FROM current_elements w LEFT JOIN way_edges e ON e.id = w.id AND e.a != e.b
WHERE w.type = 'way' AND tags['highway'] IS NOT NULL
GROUP BY ALL
