"""What three of the jobs return, stated a second time in plain SQL for DuckDB. The tests compare the two."""

EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, coalesce(text, '') AS original, regexp_replace(original, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY length(original) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM contents
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, if(place + 34 <= n_words, string_agg(word, ' ') OVER following, NULL) AS passage
    FROM words
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BASE_NOTICES_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), notices AS (
    SELECT
        doc_id,
        place,
        word || ' ' || lead(word) OVER in_order AS two,
        two || ' ' || lead(word, 2) OVER in_order AS three,
        CASE
            WHEN two = 'cc by' THEN 'cc-by'
            WHEN three = 'general public license' THEN 'gpl'
            WHEN three = 'all rights reserved' THEN 'reserved'
        END AS label
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(label) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN notices USING (doc_id)
GROUP BY doc_id
"""
