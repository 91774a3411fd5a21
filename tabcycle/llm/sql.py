"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests to verify results."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
scanned AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM scanned JOIN windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(totals.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

REPEATED_BYTE_COUNTS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, start, min(doc_id) OVER (PARTITION BY data[start + 1:start + 50]) AS earliest
    FROM (SELECT doc_id, data, unnest(range(n_bytes - 49)) AS start FROM texts)),
steps AS (
    SELECT doc_id, start - lag(start, 1, -51) OVER (PARTITION BY doc_id ORDER BY start) AS step
    FROM windows WHERE doc_id > earliest)
SELECT doc_id, n_bytes, coalesce(sum(least(step, 50)) FILTER (step > 0), 0)::BIGINT AS n_removed,
       count(*) FILTER (step > 50) AS n_spans
FROM texts LEFT JOIN steps USING (doc_id) GROUP BY doc_id, n_bytes
"""

BASE_QUALITY_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM texts),
twice AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS word FROM twice) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
