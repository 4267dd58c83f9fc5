-- uses: corrected_legs, place_register
SELECT by_sea, destination_id, destination, if(by_sea, 0, c.population) AS old_population,
    count(*) AS places, sum(num_evacuees)::BIGINT AS new_population,
    old_population + new_population AS total_population
FROM corrected_legs LEFT JOIN place_register c ON c.id = destination_id
GROUP BY by_sea, destination_id, destination, c.population
