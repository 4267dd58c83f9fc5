-- The edges of the road network.
-- uses: current_elements, way_edges
SELECT * FROM way_edges
WHERE a != b
    AND id IN (SELECT id FROM current_elements WHERE type = 'way' AND tags['highway'] IS NOT NULL)
