-- All lines with their UTC day and their revenue.
SELECT *, CAST(timezone('UTC', invoice_date) AS DATE) AS day, quantity * CAST(price AS DECIMAL(28, 4)) AS revenue
FROM invoice_lines
