-- uses: edited_nodes
WITH counted AS (FROM edited_nodes WHERE NOT deleted AND population > 0)
SELECT n.id, n.version, o.population AS old_population, n.population AS new_population,
    n.timestamp AS edited_at, n.uid
FROM counted n JOIN counted o ON o.id = n.id AND o.version = n.version - 1
WHERE greatest(o.population, n.population) >= 5::BIGINT * least(o.population, n.population)
