-- uses: harbour_routes
SELECT * EXCLUDE (run_id, lat, lon, old_population) FROM harbour_routes
