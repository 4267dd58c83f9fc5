-- uses: destination_population_corrected, place_register
SELECT floor(c.lat)::INTEGER AS square_lat, floor(c.lon)::INTEGER AS square_lon,
    (row_number() OVER (PARTITION BY square_lat, square_lon
        ORDER BY new_population / old_population DESC, destination_id))::INTEGER AS burden_rank,
    destination_id, destination, old_population, new_population,
    new_population / old_population AS burden
FROM destination_population_corrected JOIN place_register c ON c.id = destination_id
WHERE old_population > 0 AND new_population > 0
QUALIFY burden_rank <= 10
