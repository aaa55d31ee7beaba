-- Daily revenue per current country in September 2019.
SELECT invoice_date_date, country_name, count(*) AS lines, count(DISTINCT invoice) AS invoices,
    round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM prior_fact f
LEFT JOIN prior_dim_country c ON f.country_key = c.country_key AND c.is_current
WHERE invoice_date_date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
GROUP BY ALL
