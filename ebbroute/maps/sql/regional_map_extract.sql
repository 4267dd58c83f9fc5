-- uses: current_elements
WITH inside AS (
    SELECT type, id, version, 'inside' AS reason FROM current_elements
    WHERE type = 'node' AND lat > 50 AND lat < 54 AND lon > 3 AND lon < 8
),
way_nodes AS (SELECT type, id, version, unnest(nds).ref AS node FROM current_elements WHERE type = 'way'),
touching AS (
    SELECT DISTINCT type, id, version, 'touches' FROM way_nodes WHERE node IN (SELECT id FROM inside)
),
anchors AS (FROM inside UNION ALL FROM touching)
FROM anchors
UNION ALL
SELECT type, id, version, 'completes' FROM current_elements
WHERE type = 'node' AND id NOT IN (SELECT id FROM inside)
    AND id IN (SELECT node FROM way_nodes WHERE id IN (SELECT id FROM touching))
UNION ALL
SELECT DISTINCT r.type, r.id, r.version, 'has_member'
FROM (SELECT type, id, version, unnest(members) AS m FROM current_elements WHERE type = 'relation') r
JOIN anchors a ON a.type = r.m.type AND a.id = r.m.ref
