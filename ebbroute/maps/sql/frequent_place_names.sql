-- uses: places_extracted
SELECT name, count(*) AS estimated_rows
FROM places_extracted
WHERE name IS NOT NULL
GROUP BY name
HAVING count(*) >= 0.004 * (SELECT count(name) FROM places_extracted)
