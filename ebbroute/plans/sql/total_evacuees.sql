-- uses: classified_places
SELECT count(*) AS unsafe_rows, sum(population)::BIGINT AS total_evacuees
FROM classified_places
WHERE role = 'unsafe'
