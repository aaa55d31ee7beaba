-- The ten current products with the highest revenue.
SELECT stock_code, description, round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM prior_fact f
LEFT JOIN prior_dim_product p ON f.product_key = p.product_key AND p.is_current
GROUP BY stock_code, description
ORDER BY sum(revenue) DESC NULLS LAST, stock_code NULLS FIRST, description NULLS FIRST
LIMIT 10
