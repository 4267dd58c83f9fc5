-- uses: current_elements, districts, district_residents
WITH RECURSIVE regions AS (
    FROM current_elements WHERE type = 'relation' AND tags['boundary'] = 'administrative'
),
children AS (FROM (SELECT id AS parent, unnest(members) AS m FROM regions) WHERE m.role = 'subarea'),
below(region_id, type, id) AS (
    SELECT id, type, id FROM regions
    UNION
    SELECT region_id, m.type, m.ref FROM below JOIN children ON type = 'relation' AND id = parent
),
covered AS (SELECT region_id, district_id FROM below JOIN districts ON type = 'way' AND id = district_id),
people AS (
    SELECT DISTINCT region_id, id, population
    FROM covered JOIN district_residents USING (district_id) WHERE unsafe
)
SELECT r.id AS region_id, r.name,
    (SELECT count(*) FROM covered c WHERE c.region_id = r.id) AS districts,
    count(p.id) AS unsafe_places, coalesce(sum(p.population), 0)::BIGINT AS evacuees
FROM regions r LEFT JOIN people p ON p.region_id = r.id
GROUP BY r.id, r.name
