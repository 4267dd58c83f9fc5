"""DuckDB reference queries for the SQL-expressible parts of the corpus reports. Small data only."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_POSITIONS_SQL = "SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs"
_FORWARD_WINDOW_SQL = "PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND"

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT row_number() OVER () AS row_id, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""

TEXT_MEASURES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, place AS start, list(word) OVER ({_FORWARD_WINDOW_SQL} 2 FOLLOWING) AS phrase
        FROM ({_WORD_POSITIONS_SQL})
    )
    WHERE len(phrase) = 3
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated)
    GROUP BY doc_id
), lined AS (
    SELECT *, [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM docs
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

REPEAT_REMOVAL_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, place AS start, list(word) OVER ({_FORWARD_WINDOW_SQL} 19 FOLLOWING) AS passage
        FROM ({_WORD_POSITIONS_SQL})
    )
    WHERE len(passage) = 20
    QUALIFY rank() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), removed AS (
    SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS body
    FROM ({_WORD_POSITIONS_SQL})
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
    sha256(coalesce(body, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
