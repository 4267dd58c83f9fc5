-- uses: element_rows
SELECT id, name, signed_population AS population, lat, lon,
    tags['place'] = 'city' AS city, tags['harbour'] IS NOT NULL AS harbour
FROM element_rows
WHERE in_extract AND is_place AND isfinite(lat) AND isfinite(lon)
