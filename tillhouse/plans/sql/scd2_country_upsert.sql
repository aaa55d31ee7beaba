-- The country history after a load that gives every loaded member a new version.
WITH loaded AS ${dim_country},
stored AS (
    SELECT *, is_current AND EXISTS (FROM loaded l WHERE l.country_name IS NOT DISTINCT FROM p.country_name) AS closes
    FROM prior_dim_country p
)
SELECT * EXCLUDE (closes) REPLACE (
    is_current AND NOT closes AS is_current,
    CASE WHEN closes THEN TIMESTAMPTZ '2021-02-02 00:00:00+00' ELSE end_date END AS end_date)
FROM stored
UNION ALL
SELECT * REPLACE (country_key + (SELECT coalesce(max(country_key), 0) FROM prior_dim_country) AS country_key)
FROM loaded
