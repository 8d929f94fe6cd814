"""Brute-force DuckDB reference queries, used by the tests to verify results expressible in SQL."""

BASE_MEASUREMENTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, words[place:place + 2] AS three
    FROM texts, unnest(range(1, len(words) - 1)) AS places(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM windows, range(3) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies
    FROM texts, unnest(string_split(body, chr(10))) AS parts(line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copies, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""
