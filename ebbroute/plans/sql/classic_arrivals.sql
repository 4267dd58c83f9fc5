-- uses: classic_legs
SELECT run_id, destination, old_population, sum(num_evacuees)::BIGINT AS new_population
FROM classic_legs
GROUP BY run_id, by_sea, destination, old_population
HAVING by_sea OR new_population IS NOT NULL
