-- uses: element_rows
WITH versions AS (
    SELECT * FROM element_rows
    WHERE type = 'node'
    QUALIFY row_number() OVER (PARTITION BY id, version ORDER BY in_extract DESC) = 1
)
SELECT id, version, name, population, deleted, timestamp AS valid_from,
    lead(timestamp) OVER history AS valid_to, lead(version) OVER history IS NULL AS is_latest
FROM versions
WHERE id IN (SELECT id FROM versions WHERE place_class != 'other')
WINDOW history AS (PARTITION BY id ORDER BY version)
