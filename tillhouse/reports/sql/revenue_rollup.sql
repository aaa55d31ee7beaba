-- Revenue by period and country with all subtotals.
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
        AS time_level,
    grouping(country_name) = 0 AS by_country, year, quarter, month, country_name,
    count(*) AS lines, count(DISTINCT invoice) AS invoices, round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM prior_fact f
LEFT JOIN prior_dim_date d ON f.date_key = d.date_key AND d.is_current
LEFT JOIN prior_dim_country c ON f.country_key = c.country_key AND c.is_current
GROUP BY ROLLUP (year, quarter, month), ROLLUP (country_name)
HAVING count(*) > 0
