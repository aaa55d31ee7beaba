-- Earning products in order, classed by cumulative share.
WITH earning AS (
    SELECT stock_code, sum(revenue) AS revenue FROM ${sold_lines}
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
    HAVING sum(revenue) > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS running, sum(revenue) OVER () AS whole
    FROM earning
    WINDOW best AS (ORDER BY revenue DESC, stock_code)
)
SELECT stock_code, place, round(revenue, 2)::DECIMAL(18, 2) AS total_revenue, running / whole AS cumulative_share,
    CASE WHEN running - revenue < 0.80 * whole THEN 'A' WHEN running - revenue < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
