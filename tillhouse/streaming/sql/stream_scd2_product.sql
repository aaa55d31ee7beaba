-- The products' description history after all deliveries.
WITH seen AS (
    SELECT DISTINCT ON (stock_code, ingestion_time) stock_code, description, ingestion_time AS start_date
    FROM invoice_lines
    WHERE stock_code IS NOT NULL AND description IS NOT NULL
    ORDER BY stock_code, ingestion_time, invoice_date DESC NULLS LAST, description
),
changes AS (
    FROM seen
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY stock_code ORDER BY start_date)
)
SELECT row_number() OVER (ORDER BY start_date, stock_code) AS product_key, stock_code, description,
    lead(start_date) OVER timeline IS NULL AS is_current, start_date, lead(start_date) OVER timeline AS end_date
FROM changes
WINDOW timeline AS (PARTITION BY stock_code ORDER BY start_date)
