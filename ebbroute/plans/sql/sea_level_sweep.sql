-- uses: place_register
SELECT level::INTEGER AS sea_level,
    count(*) FILTER (NOT harbour AND elevation <= level) AS unsafe_places,
    coalesce(sum(population) FILTER (NOT harbour AND elevation <= level), 0)::BIGINT AS evacuees,
    evacuees - coalesce(sum(population) FILTER (NOT harbour AND elevation <= level - 1), 0)::BIGINT
        AS added_evacuees,
    count(*) FILTER (place_class = 'city' AND elevation > level) AS safe_cities,
    coalesce(sum(population) FILTER (place_class = 'city' AND elevation > level), 0)::BIGINT
        AS safe_population
FROM range(-5, 301) levels(level) LEFT JOIN place_register ON true
GROUP BY level
