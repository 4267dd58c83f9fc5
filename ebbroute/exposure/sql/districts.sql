-- uses: current_elements, way_edges
SELECT id AS district_id, name
FROM current_elements
WHERE type = 'way' AND tags['boundary'] = 'administrative' AND len(nds) >= 4
    AND nds[1].ref = nds[-1].ref AND id NOT IN (SELECT id FROM way_edges WHERE length IS NULL)
