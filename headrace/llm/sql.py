"""Brute-force DuckDB reference queries for the exact deduplication jobs."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS word
    FROM documents
), starts AS (
    SELECT doc_id, word, unnest(range(1, greatest(len(word) - 4, 1) + 1)) AS start FROM words WHERE len(word) > 0
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(word[start:start + 4], ' ') AS shingle FROM starts
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
), components AS (
    SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links,
    doc_id = component_id AS kept
FROM sizes JOIN components USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH lists AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM lists
), windows AS (
    SELECT doc_id, place, words[place] AS word,
        CASE WHEN place + 19 <= len(words) THEN array_to_string(words[place:place + 19], ' ') END AS passage
    FROM places
), repeats AS (
    SELECT doc_id, place, word,
        passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
