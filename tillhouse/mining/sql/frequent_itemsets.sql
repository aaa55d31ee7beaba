-- Sets of two or more products in at least 10 baskets and 0.2% of all.
WITH RECURSIVE items AS (SELECT *, count(DISTINCT invoice) OVER () AS everything FROM ${basket_items}),
held (invoice, stock_codes, everything) AS (
    SELECT DISTINCT invoice, []::VARCHAR[], everything FROM items
    UNION ALL
    SELECT h.invoice, list_append(h.stock_codes, i.stock_code), h.everything
    FROM held h JOIN items i ON h.invoice = i.invoice AND coalesce(i.stock_code > h.stock_codes[-1], true)
    QUALIFY count(*) OVER (PARTITION BY h.stock_codes, i.stock_code) >= greatest(10, 0.002 * h.everything)
)
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS baskets, count(*) / everything AS support
FROM held
WHERE len(stock_codes) > 1
GROUP BY stock_codes, everything
