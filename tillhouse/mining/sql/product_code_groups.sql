-- Stock codes grouped through chains of shared descriptions.
WITH RECURSIVE named AS (SELECT DISTINCT stock_code, description FROM invoice_lines WHERE price > 0),
reaches (stock_code, other) AS (
    SELECT stock_code, stock_code FROM invoice_lines WHERE stock_code IS NOT NULL
    UNION
    SELECT r.stock_code, b.stock_code
    FROM reaches r JOIN named a ON a.stock_code = r.other JOIN named b ON a.description = b.description
),
codes AS (SELECT stock_code, min(other) AS group_code FROM reaches GROUP BY stock_code),
earned AS (SELECT stock_code, sum(revenue) AS revenue FROM ${sold_lines} GROUP BY stock_code)
SELECT stock_code, group_code, count(*) OVER same AS group_size,
    round(coalesce(sum(revenue) OVER same, 0), 2)::DECIMAL(18, 2) AS group_revenue
FROM codes LEFT JOIN earned USING (stock_code)
WINDOW same AS (PARTITION BY group_code)
