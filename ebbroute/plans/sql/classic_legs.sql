-- uses: harbour_routes
SELECT run_id, false AS by_sea, place, city_share AS num_evacuees, destination, old_population
FROM harbour_routes
UNION ALL
SELECT run_id, true, place, harbour_share, 'Waterworld', 0 FROM harbour_routes WHERE go_to_harbour
