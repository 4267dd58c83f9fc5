-- uses: current_elements
WITH links AS (
    SELECT type, id, 'node' AS ref_type, unnest(nds).ref AS ref
    FROM current_elements WHERE type = 'way'
    UNION ALL
    SELECT type, id, unnest(members).type, unnest(members).ref
    FROM current_elements WHERE type = 'relation'
),
ever_mapped AS (SELECT DISTINCT type, id FROM map_elements)
SELECT l.type, l.id, count(*) AS refs,
    count(*) - count(e.id) AS missing_refs, count(e.id) - count(c.id) AS deleted_refs
FROM links l
LEFT JOIN ever_mapped e ON e.type = l.ref_type AND e.id = l.ref
LEFT JOIN current_elements c ON c.type = l.ref_type AND c.id = l.ref
GROUP BY ALL
HAVING count(c.id) < count(*)
