-- Per run and name, the pairs of city route and harbour at the least distance.
-- uses: city_routes, classified_places
SELECT u.*,
    sqrt((u.lat - h.lat) * (u.lat - h.lat) + (u.lon - h.lon) * (u.lon - h.lon)) AS distance_to_harbour,
    distance_to_harbour < distance_to_city AS go_to_harbour,
    if(go_to_harbour, trunc(0.25 * num_evacuees), NULL)::INTEGER AS harbour_share,
    if(go_to_harbour, trunc(0.75 * num_evacuees), NULL)::INTEGER AS city_share
FROM city_routes u JOIN classified_places h USING (run_id)
WHERE h.role = 'harbour'
QUALIFY distance_to_harbour = min(distance_to_harbour) OVER (PARTITION BY run_id, u.place)
