-- Sold lines priced over five times above or below their product's lower median.
WITH priced AS (FROM ${sold_lines} WHERE price > 0),
usual AS (
    SELECT stock_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS product_lines
    FROM priced
    GROUP BY stock_code
)
SELECT invoice, stock_code, invoice_date, quantity, price, median_price, product_lines,
    CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN usual USING (stock_code)
WHERE price > 5 * median_price OR 5 * price < median_price
