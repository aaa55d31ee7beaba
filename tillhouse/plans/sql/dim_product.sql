-- Each stock code once, with its latest description.
WITH latest AS (
    SELECT DISTINCT ON (stock_code) stock_code, description
    FROM invoice_lines
    WHERE stock_code IS NOT NULL
    ORDER BY stock_code, ingestion_time DESC, description IS NULL, invoice_date DESC NULLS LAST, description
)
SELECT row_number() OVER (ORDER BY stock_code) AS product_key, stock_code,
    coalesce(description, 'Unknown') AS description,
    true AS is_current, TIMESTAMPTZ '2021-02-02 00:00:00+00' AS start_date, NULL::TIMESTAMPTZ AS end_date
FROM latest
