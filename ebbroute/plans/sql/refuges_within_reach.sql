-- uses: place_register
SELECT u.id, count(*) FILTER (t.safe_city) AS safe_cities,
    coalesce(sum(t.population) FILTER (t.safe_city), 0)::BIGINT AS safe_population,
    count(*) FILTER (t.harbour) AS harbours, safe_cities + harbours = 0 AS stranded
FROM (FROM place_register WHERE unsafe) u
LEFT JOIN (FROM place_register WHERE safe_city OR harbour) t
    ON sqrt((u.lat - t.lat) * (u.lat - t.lat) + (u.lon - t.lon) * (u.lon - t.lon)) <= 0.05
GROUP BY u.id
