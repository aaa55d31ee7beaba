-- Invoices with more than one day, customer or country. Wrapped in a list, null counts as one of them.
SELECT invoice,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [day]) > 1 THEN 'day' END,
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END
    ) AS conflicts,
    count(*) AS lines, round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS total_revenue
FROM ${dated_lines}
WHERE invoice IS NOT NULL
GROUP BY invoice
HAVING conflicts <> ''
