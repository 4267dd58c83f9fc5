-- Every unsafe place with every safe city, numbered from the nearest.
-- uses: place_register
SELECT u.id, c.id AS destination_id, c.name AS destination,
    sqrt((u.lat - c.lat) * (u.lat - c.lat) + (u.lon - c.lon) * (u.lon - c.lon)) AS distance,
    2 * 6371 * asin(sqrt(least(1, sin(radians(c.lat - u.lat) / 2) ** 2
        + cos(radians(u.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - u.lon) / 2) ** 2)))
        AS distance_km,
    (row_number() OVER (PARTITION BY u.id ORDER BY distance, c.id))::INTEGER AS choice
FROM place_register u JOIN place_register c ON u.unsafe AND c.safe_city
