-- uses: corrected_legs, place_register
SELECT h.id AS harbour_id, h.name, count(l.id) AS places,
    coalesce(sum(l.num_evacuees), 0)::BIGINT AS evacuees, max(l.quay.distance) AS farthest
FROM place_register h LEFT JOIN corrected_legs l ON l.by_sea AND l.quay.id = h.id
WHERE h.harbour
GROUP BY ALL
