-- The ten best-selling products of each country and month.
WITH totals AS (
    SELECT country, date_trunc('month', day)::DATE AS month_start, stock_code,
        coalesce(sum(revenue), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM ${sold_lines}
    WHERE stock_code IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT country, month_start,
    row_number() OVER (PARTITION BY country, month_start ORDER BY revenue DESC, stock_code)::INT AS place,
    stock_code, round(revenue, 2)::DECIMAL(18, 2) AS total_revenue, units
FROM totals
QUALIFY place <= 10
