"""Brute-force DuckDB versions of the queries expressible in SQL, used as reference implementations in tests."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]) AS shingle
    FROM worded
), sized AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingled a JOIN shingled b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM overlapping JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sized USING (doc_id) GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""
