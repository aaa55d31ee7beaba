-- The customer history with each run of equal countries as one version.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY start_date, customer_key)
        - row_number() OVER (PARTITION BY customer_id, country_name ORDER BY start_date, customer_key) AS run,
        (SELECT count(*) FROM prior_fact f WHERE f.customer_key = c.customer_key) AS uses
    FROM prior_dim_customer c
)
SELECT last(customer_key ORDER BY start_date, customer_key) AS customer_key, customer_id, country_name,
    last(is_current ORDER BY start_date, customer_key) AS is_current, min(start_date) AS start_date,
    last(end_date ORDER BY start_date, customer_key) AS end_date,
    count(*) AS versions, sum(uses)::BIGINT AS fact_rows
FROM runs
GROUP BY customer_id, country_name, run
