-- The periods in which each product kept its usual price, once three invoices have confirmed that price.
WITH prices AS (
    SELECT stock_code, month_start, price, count(DISTINCT invoice) AS invoices FROM ${paid_sales} GROUP BY ALL
),
leaders AS (
    SELECT p.*,
        row_number() OVER (PARTITION BY stock_code ORDER BY month_start)
            - row_number() OVER (PARTITION BY stock_code, price ORDER BY month_start) AS run
    FROM prices p
    ANTI JOIN prices rival ON p.stock_code = rival.stock_code AND p.month_start = rival.month_start
        AND p.price <> rival.price AND p.invoices <= rival.invoices
),
changes AS (
    SELECT stock_code, min(month_start) AS from_month, price,
        lag(price) OVER (PARTITION BY stock_code ORDER BY min(month_start)) AS previous_price
    FROM leaders
    GROUP BY stock_code, price, run
    HAVING sum(invoices) >= 3
    QUALIFY price IS DISTINCT FROM previous_price
)
SELECT stock_code, from_month, lead(from_month) OVER (PARTITION BY stock_code ORDER BY from_month) AS until_month,
    price, price::DOUBLE / previous_price::DOUBLE - 1 AS price_change
FROM changes
