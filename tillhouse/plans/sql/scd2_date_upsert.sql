-- The date history after a load that gives every loaded member a new version.
WITH loaded AS ${dim_date},
stored AS (
    SELECT *, is_current AND EXISTS (FROM loaded l WHERE l.date IS NOT DISTINCT FROM p.date) AS closes
    FROM prior_dim_date p
)
SELECT * EXCLUDE (closes) REPLACE (
    is_current AND NOT closes AS is_current,
    CASE WHEN closes THEN TIMESTAMPTZ '2021-02-02 00:00:00+00' ELSE end_date END AS end_date)
FROM stored
UNION ALL
SELECT * REPLACE (date_key + (SELECT coalesce(max(date_key), 0) FROM prior_dim_date) AS date_key)
FROM loaded
