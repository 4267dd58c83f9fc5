-- Every row of the extract and of the edit feed, with its tags read.
SELECT *,
    CASE WHEN signed_population >= 0 THEN signed_population END AS population,
    coalesce(harbour OR (place_class != 'other' AND tags['population'] IS NOT NULL), false)
        AS is_place
FROM (
    SELECT *,
        tags['name'] AS name,
        CASE WHEN regexp_full_match(number, '[+-]?([0-9]+|[0-9]*[.][0-9]*)') THEN
            CASE WHEN regexp_matches(number, '^[+-]?[.]') THEN 0
                ELSE try_cast(split_part(number, '.', 1) AS INTEGER) END
        END AS signed_population,
        if(tags['place'] IN ('city', 'town', 'village', 'hamlet'), tags['place'], 'other')
            AS place_class,
        coalesce(tags['harbour'] = 'yes', false) AS harbour,
        coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS located,
        NOT coalesce(visible, true) AS deleted
    FROM (
        SELECT *, regexp_replace(tags['population'], '^[[:space:]]+|[[:space:]]+$', '', 'g') AS number
        FROM (
            SELECT *, true AS in_extract FROM map_elements
            UNION ALL BY NAME
            SELECT *, false AS in_extract FROM map_edits
        )
    )
)
