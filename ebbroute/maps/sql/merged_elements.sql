-- The highest version of each element over extract and edits; the extract wins a tie.
-- uses: element_rows
SELECT *, bool_or(in_extract) OVER (PARTITION BY type, id) AS was_in_extract
FROM element_rows
QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC, in_extract DESC) = 1
