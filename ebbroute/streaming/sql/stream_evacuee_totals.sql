-- uses: edited_places
SELECT floor(lat)::INTEGER AS square_lat, floor(lon)::INTEGER AS square_lon,
    count(*) AS unsafe_places, coalesce(sum(population), 0)::BIGINT AS evacuees
FROM edited_places
WHERE NOT harbour AND elevation <= 12
GROUP BY ALL
