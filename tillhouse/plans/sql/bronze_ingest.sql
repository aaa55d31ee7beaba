-- Every data line of the raw files with its audit columns.
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
    TIMESTAMPTZ '2021-05-02 00:00:00+00' AS ingestion_time,
    'csv' AS source_system,
    CAST(timezone('UTC', invoice_date) AS DATE) AS invoice_date_date
FROM ${parsed_lines}
