-- The fact's rows and revenue by the status of each of its four keys.
WITH keys AS (
    SELECT unnest(['customer', 'product', 'country', 'date']) AS dimension,
        unnest([customer_key, product_key, country_key, date_key]) AS surrogate_key, transaction_key, revenue
    FROM prior_fact
),
rated AS (
    SELECT *, CASE
        WHEN surrogate_key IS NULL THEN 'no_key'
        WHEN is_current THEN 'current'
        WHEN NOT is_current THEN 'closed'
        ELSE 'missing'
    END AS status
    FROM keys LEFT JOIN ${stored_versions} USING (dimension, surrogate_key)
),
cells AS (
    SELECT dimension, unnest(['no_key', 'missing', 'current', 'closed']) AS status
    FROM (VALUES ('customer'), ('product'), ('country'), ('date')) names (dimension)
)
SELECT dimension, status, count(transaction_key) AS fact_rows, count(DISTINCT surrogate_key) AS distinct_keys,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS total_revenue
FROM cells LEFT JOIN rated USING (dimension, status)
GROUP BY dimension, status
