-- The published customer segments of the raw files.
WITH metrics AS (
    SELECT customer_id, (max(max(day)) OVER () + 1 - max(day))::INT AS recency,
        count(DISTINCT invoice) AS frequency, sum(revenue) AS spend
    FROM ${sold_file_lines}
    GROUP BY customer_id
),
scored AS (
    SELECT customer_id, recency, frequency, round(spend, 2)::DECIMAL(18, 2) AS monetary,
        ntile(5) OVER (ORDER BY recency NULLS FIRST, customer_id NULLS FIRST)::INT AS r_score,
        ntile(5) OVER (ORDER BY frequency, customer_id NULLS FIRST)::INT AS f_score,
        ntile(5) OVER (ORDER BY spend NULLS FIRST, customer_id NULLS FIRST)::INT AS m_score
    FROM metrics
)
SELECT scored.*, segment FROM scored JOIN ${score_segments} USING (r_score, f_score, m_score)
