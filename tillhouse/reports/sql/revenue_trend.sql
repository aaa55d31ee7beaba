-- Monthly revenue with year to date and growth.
WITH months AS (
    SELECT date_trunc('month', day) AS start, coalesce(sum(revenue), 0) AS revenue,
        count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers
    FROM ${sold_lines}
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT year(m.start)::INT AS year, month(m.start)::INT AS month,
    round(m.revenue, 2)::DECIMAL(18, 2) AS total_revenue, m.invoices, m.customers,
    round(sum(m.revenue) OVER (PARTITION BY year(m.start) ORDER BY m.start), 2)::DECIMAL(18, 2) AS ytd_revenue,
    m.revenue / p.revenue - 1 AS mom_growth, m.revenue / y.revenue - 1 AS yoy_growth
FROM months m
LEFT JOIN months p ON p.start = m.start - INTERVAL 1 MONTH AND p.revenue > 0
LEFT JOIN months y ON y.start = m.start - INTERVAL 1 YEAR AND y.revenue > 0
