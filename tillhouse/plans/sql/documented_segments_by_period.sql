-- The documented segments from all lines ('now') and from those before August 2020 ('earlier').
WITH sold AS ${sold_lines},
periods AS (
    SELECT 'now' AS period, * FROM sold
    UNION ALL
    SELECT 'earlier', * FROM sold WHERE day < DATE '2020-08-01'
),
metrics AS (
    SELECT period, customer_id, (max(max(day)) OVER (PARTITION BY period) + 1 - max(day))::INT AS recency,
        count(DISTINCT invoice) AS frequency, sum(revenue) AS spend
    FROM periods
    GROUP BY period, customer_id
),
scored AS (
    SELECT period, customer_id, recency, frequency, round(spend, 2)::DECIMAL(18, 2) AS monetary,
        ntile(5) OVER (PARTITION BY period ORDER BY recency DESC NULLS FIRST, customer_id)::INT AS r_score,
        ntile(5) OVER (PARTITION BY period ORDER BY frequency, customer_id)::INT AS f_score,
        ntile(5) OVER (PARTITION BY period ORDER BY spend NULLS FIRST, customer_id)::INT AS m_score
    FROM metrics
    WHERE customer_id IS NOT NULL
)
SELECT scored.*, CASE WHEN segment = 'At risk' AND r_score = 1 THEN 'Hibernating' ELSE segment END AS segment
FROM scored JOIN ${score_segments} USING (r_score, f_score, m_score)
