-- The customer history after a load that versions only new and changed customers.
WITH changed AS (
    SELECT * FROM ${dim_customer} l
    WHERE NOT (
        SELECT count(*) = 1 AND bool_and(p.country_name IS NOT DISTINCT FROM l.country_name)
        FROM prior_dim_customer p
        WHERE p.is_current AND p.customer_id = l.customer_id
    )
),
stored AS (SELECT *, is_current AND customer_id IN (SELECT customer_id FROM changed) AS closes FROM prior_dim_customer)
SELECT * EXCLUDE (closes) REPLACE (
    is_current AND NOT closes AS is_current,
    CASE WHEN closes THEN TIMESTAMPTZ '2021-02-02 00:00:00+00' ELSE end_date END AS end_date)
FROM stored
UNION ALL
SELECT * REPLACE (
    row_number() OVER (ORDER BY customer_id) + (SELECT coalesce(max(customer_key), 0) FROM stored) AS customer_key)
FROM changed
