-- The incomplete, odd and late lines of each delivery.
SELECT ingestion_time, count(*) AS lines,
    count(*) FILTER (starts_with(invoice, 'C')) AS cancelled,
    count(*) - count(invoice) AS no_invoice,
    count(*) - count(stock_code) AS no_product,
    count(*) - count(customer_id) AS no_customer,
    count(*) - count(invoice_date) AS undated,
    count(*) - count(revenue) AS no_revenue,
    count(*) FILTER (NOT starts_with(invoice, 'C') AND (quantity <= 0 OR price <= 0)) AS odd_sales,
    count(*) FILTER (delay > 7) AS late,
    max(delay)::INT AS max_delay_days
FROM (SELECT *, timezone('UTC', ingestion_time)::DATE - day AS delay FROM ${dated_lines})
GROUP BY ingestion_time
