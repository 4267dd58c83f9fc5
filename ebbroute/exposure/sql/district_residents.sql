-- Each district with the settlements inside or on its outline.
-- uses: districts, way_edges, place_register
SELECT district_id, p.id, p.unsafe, p.population
FROM districts JOIN way_edges e ON e.id = district_id
JOIN place_register p ON lat BETWEEN least(a_lat, b_lat) AND greatest(a_lat, b_lat)
WHERE place_class != 'other'
GROUP BY ALL
HAVING count(*) FILTER ((a_lat > lat) != (b_lat > lat)
        AND lon < a_lon + (b_lon - a_lon) * (lat - a_lat) / (b_lat - a_lat)) % 2 = 1
    OR bool_or((b_lon - a_lon) * (lat - a_lat) = (b_lat - a_lat) * (lon - a_lon)
        AND lon BETWEEN least(a_lon, b_lon) AND greatest(a_lon, b_lon))
