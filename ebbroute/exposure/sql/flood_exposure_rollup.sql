-- uses: place_register
SELECT coalesce(p.square, 'all') AS square, coalesce(p.place_class, 'all') AS place_class,
    count(*) AS places, sum(people)::BIGINT AS population, count(*) FILTER (unsafe) AS unsafe_places,
    sum(if(unsafe, people, 0))::BIGINT AS evacuees, count(*) - count(elevation) AS without_elevation,
    evacuees / nullif(sum(people), 0) AS evacuee_share
FROM (
    SELECT *, floor(lat)::INTEGER || ':' || floor(lon)::INTEGER AS square,
        coalesce(population, 0) AS people
    FROM place_register WHERE place_class != 'other'
) p
GROUP BY CUBE (p.square, p.place_class)
HAVING places > 0
