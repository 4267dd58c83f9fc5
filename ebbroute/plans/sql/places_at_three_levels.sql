-- uses: place_register
SELECT sea_level AS scenario, *
FROM (SELECT unnest([12, 100, 300]) AS sea_level, * FROM place_register)
