-- The ten products on which each segment spends most.
WITH totals AS (
    SELECT segment, stock_code, coalesce(sum(revenue), 0) AS revenue, count(DISTINCT customer_id) AS buyers
    FROM ${sold_lines} JOIN ${rfm_segments_documented} USING (customer_id)
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stock_code)::INT AS place,
    stock_code, round(revenue, 2)::DECIMAL(18, 2) AS total_revenue, buyers
FROM totals
QUALIFY place <= 10
