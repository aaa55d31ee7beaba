-- One row per byte: it is removed if a window of 100 bytes that covers it has also started earlier.
WITH spelled AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents),
windows AS (
    SELECT *, string_agg(byte, '') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(range(len(bytes))) AS place, unnest(bytes) AS byte FROM spelled)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
),
judged AS (
    SELECT
        doc_id,
        place,
        byte,
        length(passage) = 2 * 100 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM judged
),
spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
