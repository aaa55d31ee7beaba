-- Lines that occur more than once.
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
    count(*) AS copies, count(DISTINCT ingestion_time) AS deliveries,
    min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen,
    coalesce(sum(counted) - max(counted), 0)::DECIMAL(18, 4) AS excess_revenue
FROM (SELECT *, CASE WHEN NOT starts_with(invoice, 'C') THEN revenue END AS counted FROM ${dated_lines})
GROUP BY ALL
HAVING count(*) > 1
