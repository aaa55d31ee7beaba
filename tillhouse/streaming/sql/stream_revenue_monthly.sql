-- Monthly revenue after all deliveries.
SELECT year(day)::INT AS year, month(day)::INT AS month, count(*) AS lines,
    round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM ${sold_lines}
GROUP BY ALL
