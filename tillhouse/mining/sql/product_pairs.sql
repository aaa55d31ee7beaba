-- Pairs of products in at least five baskets.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders FROM ${basket_items})
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS baskets,
    a.holders AS baskets_a, b.holders AS baskets_b, count(*) / a.holders AS confidence,
    count(*) * (SELECT count(DISTINCT invoice) FROM items) / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders
HAVING count(*) >= 5
