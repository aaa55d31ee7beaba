-- The size of the ten tables after the raw files have been loaded twice.
WITH sold AS ${sold_file_lines},
marts AS (
    SELECT 'revenue_monthly' AS table_name, sum(revenue) AS amount FROM sold GROUP BY year(day), month(day)
    UNION ALL
    SELECT 'revenue_country', sum(revenue) FROM sold GROUP BY country
    UNION ALL
    SELECT 'rfm_analysis', sum(revenue) FROM sold GROUP BY customer_id
    UNION ALL
    (SELECT 'product_revenue_performance', sum(revenue) FROM sold GROUP BY stock_code ORDER BY 2 DESC LIMIT 10)
)
SELECT 'bronze' AS table_name, count(*) AS row_count, NULL::BIGINT AS current_rows, NULL::BIGINT AS max_key,
    NULL::DECIMAL(18, 2) AS total_revenue
FROM ${bronze_ingest}
UNION ALL
SELECT 'dim_' || dimension, 2 * count(place), count(place), 2 * max(place), NULL
FROM (VALUES ('customer'), ('product'), ('country'), ('date')) names (dimension)
LEFT JOIN ${file_members} USING (dimension)
GROUP BY dimension
UNION ALL
SELECT 'fact_transaction', count(*), NULL, nullif(count(*), 0), round(sum(revenue), 2)::DECIMAL(18, 2) FROM sold
UNION ALL
SELECT name, count(table_name), NULL, NULL, sum(round(amount, 2))::DECIMAL(18, 2)
FROM (VALUES ('revenue_monthly'), ('revenue_country'), ('rfm_analysis'), ('product_revenue_performance')) n (name)
LEFT JOIN marts ON name = table_name
GROUP BY name
