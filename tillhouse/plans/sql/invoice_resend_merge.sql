-- Each invoice as it was last sent, and all lines without an invoice.
SELECT * FROM invoice_lines
QUALIFY invoice IS NULL OR ingestion_time = max(ingestion_time) OVER (PARTITION BY invoice)
