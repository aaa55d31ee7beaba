-- The dated sales of a known product with a positive quantity and price, with their month.
SELECT *, date_trunc('month', day)::DATE AS month_start
FROM ${sold_lines}
WHERE stock_code IS NOT NULL AND day IS NOT NULL AND quantity > 0 AND price > 0
