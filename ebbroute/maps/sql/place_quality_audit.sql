-- uses: current_elements, terrain_grid
WITH checked AS (
    SELECT e.*, g.elevation,
        lower(trim(tags['place'], ' ')) IN ('city', 'town', 'village', 'hamlet') AS settlement
    FROM current_elements e
    LEFT JOIN terrain_grid g ON g.cell_row = floor(256 * e.lat) AND g.cell_col = floor(256 * e.lon)
    WHERE settlement OR tags['harbour'] IS NOT NULL
)
SELECT type, id, 'no_position' AS problem, NULL::VARCHAR AS raw_value FROM checked WHERE NOT located
UNION ALL
SELECT type, id, 'no_elevation', NULL FROM checked WHERE located AND elevation IS NULL
UNION ALL
SELECT type, id, 'harbour_not_yes', tags['harbour'] FROM checked WHERE tags['harbour'] != 'yes'
UNION ALL
SELECT type, id, 'class_spelling', tags['place'] FROM checked
WHERE settlement AND place_class = 'other'
UNION ALL
SELECT type, id, 'no_name', NULL FROM checked WHERE settlement AND coalesce(trim(name, ' '), '') = ''
UNION ALL
SELECT type, id, 'no_population', NULL FROM checked WHERE settlement AND tags['population'] IS NULL
UNION ALL
SELECT type, id, 'odd_population', tags['population'] FROM checked
WHERE settlement AND NOT regexp_full_match(tags['population'], '[0-9]{1,9}')
