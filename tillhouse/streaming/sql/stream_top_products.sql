-- The ten products with the highest revenue after all deliveries.
SELECT row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, stock_code)::INT AS place, stock_code,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS total_revenue
FROM ${sold_lines}
WHERE stock_code IS NOT NULL
GROUP BY stock_code
QUALIFY place <= 10
