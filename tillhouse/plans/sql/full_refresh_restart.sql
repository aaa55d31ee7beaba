-- All versions after the raw files have been loaded once into the stored warehouse.
WITH loaded AS ${file_members},
stored AS (
    SELECT *, is_current AND EXISTS (
        FROM loaded l WHERE l.dimension = v.dimension AND l.member IS NOT DISTINCT FROM v.member
    ) AS closes
    FROM ${stored_versions} v
)
SELECT dimension, surrogate_key, member, is_current AND NOT closes AS is_current, start_date,
    CASE WHEN closes THEN TIMESTAMPTZ '2021-05-02 00:00:00+00' ELSE end_date END AS end_date,
    0::BIGINT AS fact_rows
FROM stored
UNION ALL
SELECT dimension, place + (SELECT coalesce(max(surrogate_key), 0) FROM stored WHERE dimension = l.dimension),
    member, true, TIMESTAMPTZ '2021-05-02 00:00:00+00', NULL, sold_lines
FROM loaded l
