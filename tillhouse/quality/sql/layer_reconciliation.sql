-- Where each month's lines and money are after a right load.
SELECT year(day)::INT AS year, month(day)::INT AS month,
    count(*) AS bronze_lines,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS bronze_revenue,
    count(*) FILTER (cancels) AS cancelled_lines,
    round(coalesce(sum(revenue) FILTER (cancels), 0), 2)::DECIMAL(18, 2) AS cancelled_revenue,
    count(*) FILTER (invoice IS NULL) AS no_invoice_lines,
    round(coalesce(sum(revenue) FILTER (invoice IS NULL), 0), 2)::DECIMAL(18, 2) AS no_invoice_revenue,
    count(*) FILTER (NOT cancels) AS fact_lines,
    round(coalesce(sum(revenue) FILTER (NOT cancels), 0), 2)::DECIMAL(18, 2) AS fact_revenue,
    fact_revenue AS mart_revenue,
    true AS balanced
FROM (SELECT *, starts_with(invoice, 'C') AS cancels FROM ${dated_lines})
GROUP BY year(day), month(day)
