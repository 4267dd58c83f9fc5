-- Each version of a node in the edit feed, once.
-- uses: element_rows
SELECT DISTINCT ON (id, version) * FROM element_rows WHERE NOT in_extract AND type = 'node'
