-- The highest version of each element of the extract, unless it is a deletion.
-- uses: element_rows
SELECT * FROM element_rows
WHERE in_extract
QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1 AND NOT deleted
