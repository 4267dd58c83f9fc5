-- uses: place_register, valid_samples
WITH near AS (
    SELECT p.id, s.elevation AS height,
        sqrt((p.lat - s.lat) * (p.lat - s.lat) + (p.lon - s.lon) * (p.lon - s.lon)) AS distance
    FROM place_register p JOIN valid_samples s ON s.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
    WHERE p.elevation IS NULL AND distance <= 1 / 128
)
SELECT id, count(distance) AS samples,
    sum(height / distance ** 2) / sum(1 / distance ** 2) AS elevation, min(distance) AS nearest_sample
FROM place_register p LEFT JOIN near USING (id)
WHERE p.elevation IS NULL
GROUP BY id
