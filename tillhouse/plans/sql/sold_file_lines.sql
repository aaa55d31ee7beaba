-- The lines of the raw files that count as revenue.
SELECT *, invoice_date_date AS day, quantity * CAST(price AS DECIMAL(28, 4)) AS revenue
FROM ${bronze_ingest}
WHERE NOT starts_with(invoice, 'C')
