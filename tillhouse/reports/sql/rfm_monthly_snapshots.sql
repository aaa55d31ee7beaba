-- Metrics and scores recomputed from scratch after each trading month.
WITH purchases AS ${customer_purchases},
snapshots AS (SELECT DISTINCT (month_start + INTERVAL 1 MONTH)::DATE AS snapshot_date FROM purchases),
metrics AS (
    SELECT snapshot_date, customer_id, (snapshot_date - max(day))::INT AS recency,
        count(DISTINCT invoice) AS frequency, coalesce(sum(revenue), 0) AS spend
    FROM snapshots JOIN purchases ON day < snapshot_date
    GROUP BY snapshot_date, customer_id
)
SELECT snapshot_date, customer_id, recency, frequency, round(spend, 2)::DECIMAL(18, 2) AS monetary,
    ntile(5) OVER (PARTITION BY snapshot_date ORDER BY recency DESC, customer_id)::INT AS r_score,
    ntile(5) OVER (PARTITION BY snapshot_date ORDER BY frequency, customer_id)::INT AS f_score,
    ntile(5) OVER (PARTITION BY snapshot_date ORDER BY spend, customer_id)::INT AS m_score
FROM metrics
