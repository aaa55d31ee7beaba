-- One row per invoice.
SELECT invoice, starts_with(invoice, 'C') AS is_cancellation,
    min(invoice_date) AS invoice_date, min(customer_id) AS customer_id, min(country) AS country,
    count(*) AS lines, count(DISTINCT stock_code) AS products, sum(quantity)::BIGINT AS units,
    round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM ${dated_lines}
WHERE invoice IS NOT NULL
GROUP BY invoice
