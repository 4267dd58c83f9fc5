-- uses: place_register, valid_samples
WITH sizes AS (SELECT unnest([16, 64, 256, 1024]) AS k),
cells AS (
    SELECT k, floor(k * lat) AS y, floor(k * lon) AS x, avg(elevation) AS height
    FROM sizes CROSS JOIN valid_samples GROUP BY ALL
),
assessed AS (
    SELECT s.k, p.*, height,
        coalesce(place_class = 'city' AND height > 12, false) AS is_safe,
        coalesce(NOT harbour AND height <= 12, false) AS is_unsafe
    FROM sizes s LEFT JOIN place_register p ON true
    LEFT JOIN cells c ON c.k = s.k AND y = floor(s.k * lat) AND x = floor(s.k * lon)
)
SELECT k AS cells_per_degree, count(id) - count(height) AS without_elevation,
    count(*) FILTER (is_safe) AS safe_cities, count(*) FILTER (is_unsafe) AS unsafe_places,
    coalesce(sum(population) FILTER (is_unsafe), 0)::BIGINT AS evacuees,
    count(*) FILTER (is_safe != safe_city OR is_unsafe != unsafe) AS changed_places
FROM assessed
GROUP BY k
