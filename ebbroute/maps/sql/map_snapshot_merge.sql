-- uses: merged_elements
SELECT type, id, version, lat, lon, name, deleted,
    CASE WHEN in_extract THEN 'kept' WHEN was_in_extract THEN 'replaced' ELSE 'inserted' END AS outcome
FROM merged_elements
