"""DuckDB reference implementations of the queries in ``queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

JACCARD_GROUPS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[place], words[place + 1], words[place + 2])
        FOR place IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingle
    FROM worded
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT own_id, other_id
    FROM (
        SELECT a.doc_id AS own_id, b.doc_id AS other_id, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes own ON own.doc_id = own_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 90 * (own.n_shingles + other.n_shingles - shared)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other_id FROM reachable JOIN links ON own_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BM25_SEARCH = r"""
WITH
termed AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS terms
    FROM documents
),
corpus AS (SELECT count(*) AS total, avg(len(terms)) AS mean_length FROM termed),
postings AS (
    SELECT doc_id, term, length, count(*) AS repeats, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT doc_id, unnest(terms) AS term, len(terms) AS length FROM termed)
    GROUP BY doc_id, term, length
),
scores AS (
    SELECT query_id, doc_id, round(sum(
        ln(1 + (total - holders + 0.5) / (holders + 0.5))
        * repeats * 2.2 / (repeats + 1.2 * (0.25 + 0.75 * length / mean_length))
    ), 6) AS score
    FROM (SELECT doc_id AS query_id, term FROM postings WHERE doc_id % 20 = 0)
    JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""
