-- uses: city_routes
SELECT * EXCLUDE (run_id) FROM city_routes
