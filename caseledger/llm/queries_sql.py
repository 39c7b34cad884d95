"""DuckDB equivalents of the queries in :mod:`caseledger.llm.queries` that SQL can express."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS no
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY no)
    QUALIFY no <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS ours, b.doc_id AS theirs
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes AS sa ON sa.doc_id = a.doc_id JOIN sizes AS sb ON sb.doc_id = b.doc_id
    GROUP BY ours, theirs, sa.n_shingles, sb.n_shingles
    HAVING 100 * count(*) >= 80 * (sa.n_shingles + sb.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, theirs FROM reached JOIN links ON ours = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
