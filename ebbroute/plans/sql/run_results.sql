-- Plan, destinations and total of one run together.
-- uses: evacuation_plan, destination_population, total_evacuees
SELECT 'plan' AS dataset, * FROM evacuation_plan
UNION ALL BY NAME
SELECT 'destinations' AS dataset, * FROM destination_population
UNION ALL BY NAME
SELECT 'total' AS dataset, t.total_evacuees AS num_evacuees FROM total_evacuees t
