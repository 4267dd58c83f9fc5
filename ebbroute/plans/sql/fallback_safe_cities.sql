-- uses: place_city_pairs
SELECT id, choice, destination_id, destination, distance FROM place_city_pairs WHERE choice <= 3
