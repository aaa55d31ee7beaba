-- The figures of a faithful ORC copy: one row per dimension and one per day of the fact.
WITH figures (table_name, invoice_date_date, row_count, min_key, max_key, total_revenue) AS (
    SELECT 'fact_transaction', invoice_date_date, count(*), min(transaction_key), max(transaction_key), sum(revenue)
    FROM prior_fact GROUP BY invoice_date_date
    UNION ALL SELECT 'dim_customer', NULL, count(*), min(customer_key), max(customer_key), NULL FROM prior_dim_customer
    UNION ALL SELECT 'dim_product', NULL, count(*), min(product_key), max(product_key), NULL FROM prior_dim_product
    UNION ALL SELECT 'dim_country', NULL, count(*), min(country_key), max(country_key), NULL FROM prior_dim_country
    UNION ALL SELECT 'dim_date', NULL, count(*), min(date_key), max(date_key), NULL FROM prior_dim_date
)
SELECT table_name, invoice_date_date, 'orc' AS storage_format, partitioned_by, clustered_by, entity,
    figures.row_count, min_key, max_key, total_revenue::DECIMAL(28, 4) AS total_revenue, 0::BIGINT AS differing_rows
FROM figures
JOIN ${publish_serving_tables} USING (table_name)
