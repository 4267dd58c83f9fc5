-- uses: districts, district_residents
SELECT district_id, name, count(id) AS places, count(*) FILTER (unsafe) AS unsafe_places,
    coalesce(sum(population) FILTER (unsafe), 0)::BIGINT AS evacuees
FROM districts LEFT JOIN district_residents USING (district_id)
GROUP BY ALL
