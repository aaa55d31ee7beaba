-- From each month's predecessor to the month itself: gained and lost products, volume, other lines and price.
WITH sold AS (
    SELECT date_trunc('month', day)::DATE AS month_start, quantity, coalesce(revenue, 0) AS revenue,
        CASE WHEN quantity > 0 AND price > 0 THEN stock_code END AS product
    FROM ${sold_lines}
    WHERE day IS NOT NULL
),
months AS (
    SELECT month_start FROM sold
    UNION
    SELECT (month_start + INTERVAL 1 MONTH)::DATE FROM sold WHERE month_start < (SELECT max(month_start) FROM sold)
),
products AS (
    SELECT m.month_start, product IS NOT NULL AS paid,
        sum(quantity) FILTER (s.month_start < m.month_start) AS old_units,
        sum(revenue) FILTER (s.month_start < m.month_start) AS old_revenue,
        sum(quantity) FILTER (s.month_start = m.month_start) AS new_units,
        sum(revenue) FILTER (s.month_start = m.month_start) AS new_revenue,
        coalesce(new_revenue, 0) - coalesce(old_revenue, 0) AS change,
        ((new_units - old_units) * (old_revenue * 10000)::HUGEINT // nullif(old_units * 100, 0))::BIGINT * 0.01
            AS volume
    FROM months m
    JOIN sold s ON s.month_start BETWEEN m.month_start - INTERVAL 1 MONTH AND m.month_start
    GROUP BY m.month_start, product
),
bridge AS (
    SELECT month_start,
        round(coalesce(sum(old_revenue), 0), 2)::DECIMAL(18, 2) AS previous_revenue,
        round(coalesce(sum(change) FILTER (paid AND old_units IS NULL), 0), 2)::DECIMAL(18, 2) AS gained_products,
        round(coalesce(sum(change) FILTER (paid AND new_units IS NULL), 0), 2)::DECIMAL(18, 2) AS lost_products,
        coalesce(sum(volume) FILTER (paid), 0)::DECIMAL(18, 2) AS volume_effect,
        round(coalesce(sum(change) FILTER (NOT paid), 0), 2)::DECIMAL(18, 2) AS other_effect,
        round(coalesce(sum(new_revenue), 0), 2)::DECIMAL(18, 2) AS total_revenue
    FROM products
    GROUP BY month_start
)
SELECT * EXCLUDE (total_revenue),
    (total_revenue - previous_revenue - gained_products - lost_products - volume_effect - other_effect)
        ::DECIMAL(18, 2) AS price_effect,
    total_revenue
FROM bridge
