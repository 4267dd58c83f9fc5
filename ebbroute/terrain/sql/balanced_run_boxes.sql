-- uses: valid_samples
WITH RECURSIVE squares AS (
    SELECT floor(lat / side) * side AS lat_min, floor(lon / side) * side AS lon_min, side,
        count(*) AS samples, count(*) > (SELECT count(*) / 50 FROM valid_samples) AS oversized
    FROM (SELECT lat, lon, 2 ** unnest(range(-8, 7)) AS side FROM valid_samples)
    GROUP BY 1, 2, 3
),
opened AS (
    FROM squares WHERE side = 64
    UNION ALL
    SELECT q.* FROM opened p JOIN squares q ON q.side = p.side / 2
        AND floor(q.lat_min / p.side) * p.side = p.lat_min
        AND floor(q.lon_min / p.side) * p.side = p.lon_min
    WHERE p.oversized
)
FROM opened WHERE NOT oversized OR side = 1 / 256
