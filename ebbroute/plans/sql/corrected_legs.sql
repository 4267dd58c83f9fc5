-- Per scenario, each unsafe place's leg over land and, if a harbour is closer, its leg by sea.
-- uses: scenario_places
WITH unsafe AS (FROM scenario_places WHERE NOT harbour AND elevation <= sea_level),
refuges AS (
    SELECT *, place_class = 'city' AND elevation > sea_level AS is_safe
    FROM scenario_places WHERE is_safe OR harbour
),
measured AS (
    SELECT scenario, u.id, u.name, u.population, t.is_safe, t.harbour,
        {'distance': sqrt((u.lat - t.lat) * (u.lat - t.lat) + (u.lon - t.lon) * (u.lon - t.lon)),
            'id': t.id, 'name': t.name} AS target
    FROM unsafe u LEFT JOIN refuges t USING (scenario)
),
chosen AS (
    SELECT scenario, id, name AS place, population,
        min(target) FILTER (is_safe) AS city, min(target) FILTER (harbour) AS quay
    FROM measured
    GROUP BY ALL
),
decided AS (
    SELECT *, coalesce(quay.distance < coalesce(city.distance, 'inf'), false) AS sails FROM chosen
)
SELECT scenario, id, false AS by_sea, place, population - if(sails, population // 4, 0) AS num_evacuees,
    city.id AS destination_id, city.name AS destination, quay
FROM decided
UNION ALL
SELECT scenario, id, true, place, population // 4, NULL, 'Waterworld', quay FROM decided WHERE sails
