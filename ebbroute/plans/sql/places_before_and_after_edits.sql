-- uses: place_register, edited_places
SELECT 'old' AS scenario, 12 AS sea_level, * FROM place_register
UNION ALL BY NAME
SELECT 'new' AS scenario, 12 AS sea_level, * FROM edited_places
