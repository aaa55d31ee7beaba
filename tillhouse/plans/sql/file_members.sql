-- The dimension members of the raw files: their place in key order, and their sold lines.
WITH lines AS (SELECT *, coalesce(NOT starts_with(invoice, 'C'), false) AS sold FROM ${bronze_ingest})
SELECT 'customer' AS dimension, customer_id::VARCHAR AS member,
    row_number() OVER (ORDER BY customer_id) AS place, count(*) FILTER (sold) AS sold_lines
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'product', stock_code, row_number() OVER (ORDER BY stock_code), count(*) FILTER (sold)
FROM lines WHERE stock_code IS NOT NULL GROUP BY stock_code
UNION ALL
SELECT 'country', country, row_number() OVER (ORDER BY country), count(*) FILTER (sold)
FROM lines WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'date', invoice_date_date::VARCHAR, row_number() OVER (ORDER BY invoice_date_date NULLS FIRST),
    count(invoice_date_date) FILTER (sold)
FROM lines GROUP BY invoice_date_date
