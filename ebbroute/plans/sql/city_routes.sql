-- Per run and name, the pairs of unsafe row and safe city at the least distance.
-- uses: classified_places
SELECT run_id, u.name AS place, u.population AS num_evacuees, u.lat, u.lon,
    c.name AS destination, c.population AS old_population,
    sqrt((u.lat - c.lat) * (u.lat - c.lat) + (u.lon - c.lon) * (u.lon - c.lon)) AS distance_to_city
FROM classified_places u JOIN classified_places c USING (run_id)
WHERE u.role = 'unsafe' AND c.role = 'safe_city'
QUALIFY distance_to_city = min(distance_to_city) OVER (PARTITION BY run_id, u.name)
