-- Revenue per month of the current dates.
SELECT year, month, round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM prior_fact f
LEFT JOIN prior_dim_date d ON f.date_key = d.date_key AND d.is_current
GROUP BY year, month
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST
