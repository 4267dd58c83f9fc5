-- uses: flood_classification, evacuation_plan
WITH due AS (
    SELECT name AS place, count(*) AS unsafe_rows, coalesce(sum(population), 0)::BIGINT AS must_move
    FROM flood_classification WHERE role = 'unsafe' GROUP BY name
)
SELECT d.place, unsafe_rows, must_move, count(p.listed) AS plan_rows,
    coalesce(sum(num_evacuees), 0)::BIGINT AS planned, planned - must_move AS difference
FROM due d
LEFT JOIN (SELECT *, true AS listed FROM evacuation_plan) p ON p.place IS NOT DISTINCT FROM d.place
GROUP BY d.place, unsafe_rows, must_move
