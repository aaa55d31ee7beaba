-- Every pair of documents that share a shingle is compared, and links are followed as far as they lead.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingled AS (
    SELECT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded)
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER five_words = 5
),
sets AS MATERIALIZED (SELECT doc_id, list(DISTINCT shingle) AS shingles FROM shingled GROUP BY doc_id),
postings AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other, 2 * count(*) = a.size + b.size AS is_copy
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT
    doc_id,
    coalesce(len(shingles), 0) AS n_shingles,
    component_id,
    component_size,
    coalesce(n_copies, 1) AS n_copies
FROM (SELECT doc_id, min(other) AS component_id, count(*) AS component_size FROM reached GROUP BY doc_id)
LEFT JOIN sets USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_copies FROM links WHERE is_copy GROUP BY doc_id) USING (doc_id)
