"""DuckDB reference SQL that tests use to verify the corpus queries' exactly defined columns."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"

LICENSE_PHRASES_SQL = rf"""
WITH {_TEXTS_CTE}, split AS (
    SELECT doc_id,
        regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
            AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

LINE_DEDUP_SQL = rf"""
WITH {_TEXTS_CTE}, lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM texts)
), keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS line_key
    FROM lines
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS common
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_COUNTS_SQL = rf"""
WITH {_TEXTS_CTE}, split AS (
    SELECT *, regexp_extract_all(text, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM texts
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS eight
    FROM words QUALIFY len(eight) = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
