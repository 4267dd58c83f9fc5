WITH axes AS (
    SELECT elevation,
        (lon / sqrt(3) - lat / 3) / 0.0025::DOUBLE AS q, (2 * lat / 3) / 0.0025::DOUBLE AS r,
        -q - r AS t,
        floor(q + 0.5) AS whole_q, floor(r + 0.5) AS whole_r, floor(t + 0.5) AS whole_t,
        abs(whole_q - q) > greatest(abs(whole_r - r), abs(whole_t - t)) AS fix_q,
        NOT fix_q AND abs(whole_r - r) > abs(whole_t - t) AS fix_r
    FROM elevation_samples
    WHERE lat > -90 AND lat < 90 AND lon > -180 AND lon < 180
)
SELECT if(fix_q, -whole_r - whole_t, whole_q)::BIGINT AS hex_q,
    if(fix_r, -whole_q - whole_t, whole_r)::BIGINT AS hex_r,
    count(*) AS samples, avg(elevation) AS elevation
FROM axes
GROUP BY ALL
