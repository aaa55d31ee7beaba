-- The customer history after a load that gives every loaded member a new version.
WITH loaded AS ${dim_customer},
stored AS (
    SELECT *, is_current AND EXISTS (FROM loaded l WHERE l.customer_id IS NOT DISTINCT FROM p.customer_id) AS closes
    FROM prior_dim_customer p
)
SELECT * EXCLUDE (closes) REPLACE (
    is_current AND NOT closes AS is_current,
    CASE WHEN closes THEN TIMESTAMPTZ '2021-02-02 00:00:00+00' ELSE end_date END AS end_date)
FROM stored
UNION ALL
SELECT * REPLACE (customer_key + (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer) AS customer_key)
FROM loaded
