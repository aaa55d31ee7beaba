-- Daily revenue per country with trailing sums and customers.
WITH visits AS (
    SELECT country, day, customer_id, coalesce(sum(revenue), 0) AS revenue
    FROM ${sold_lines}
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT d.country, d.day AS invoice_day,
    round(sum(revenue) FILTER (v.day = d.day), 2)::DECIMAL(18, 2) AS day_revenue,
    round(sum(revenue) FILTER (v.day > d.day - 7), 2)::DECIMAL(18, 2) AS revenue_7d,
    round(sum(revenue), 2)::DECIMAL(18, 2) AS revenue_28d,
    count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT country, day FROM visits) d
JOIN visits v ON v.country IS NOT DISTINCT FROM d.country AND v.day BETWEEN d.day - 27 AND d.day
GROUP BY d.country, d.day
