-- Each line once.
SELECT DISTINCT * EXCLUDE (ingestion_time) FROM invoice_lines
