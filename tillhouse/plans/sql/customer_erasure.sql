-- What the warehouse holds on each customer once those without a row since February 2020 are erased.
WITH facts AS (
    SELECT customer_id, revenue, invoice_date_date FROM prior_fact LEFT JOIN prior_dim_customer USING (customer_key)
),
active AS (
    SELECT customer_id FROM facts WHERE invoice_date_date >= DATE '2020-02-01'
    UNION
    SELECT customer_id FROM invoice_lines
    WHERE coalesce(invoice_date, ingestion_time) >= TIMESTAMPTZ '2020-02-01 00:00:00+00'
),
traces (customer_id, kind, revenue) AS (
    SELECT customer_id, 'fact', revenue FROM facts
    UNION ALL SELECT customer_id, 'line', NULL FROM invoice_lines
    UNION ALL SELECT customer_id, 'version', NULL FROM prior_dim_customer
    UNION ALL SELECT NULL, NULL, NULL
)
SELECT active.customer_id, count(*) FILTER (kind = 'line') AS bronze_lines,
    count(*) FILTER (kind = 'version' AND active.customer_id IS NOT NULL) AS versions,
    count(*) FILTER (kind = 'fact') AS fact_rows,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS fact_revenue
FROM traces
LEFT JOIN active ON traces.customer_id = active.customer_id
GROUP BY active.customer_id
