-- uses: scenario_places = places_at_three_levels, corrected_legs
SELECT scenario AS sea_level, by_sea, destination_id, destination,
    count(*) AS places, sum(num_evacuees)::BIGINT AS new_population
FROM corrected_legs
GROUP BY ALL
