-- Revenue per current country.
SELECT country_name, round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM prior_fact f
LEFT JOIN prior_dim_country c ON f.country_key = c.country_key AND c.is_current
GROUP BY country_name
ORDER BY sum(revenue) DESC NULLS LAST, country_name NULLS FIRST
