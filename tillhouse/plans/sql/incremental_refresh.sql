-- The four marts over the stored sales and those of the raw files together.
WITH sold AS (
    SELECT invoice, customer_id, stock_code, n.country_name, date, year, month, revenue
    FROM prior_fact
    LEFT JOIN prior_dim_customer USING (customer_key)
    LEFT JOIN prior_dim_product USING (product_key)
    LEFT JOIN prior_dim_country n USING (country_key)
    LEFT JOIN prior_dim_date USING (date_key)
    UNION ALL
    SELECT invoice, customer_id, stock_code, country, day, year(day)::INT, month(day)::INT, revenue
    FROM ${sold_file_lines}
),
metrics AS (
    SELECT customer_id, (max(max(date)) OVER () + 1 - max(date))::INT AS recency,
        count(DISTINCT invoice) AS frequency, sum(revenue) AS revenue
    FROM sold
    GROUP BY customer_id
),
scored AS (
    SELECT *,
        ntile(5) OVER (ORDER BY recency NULLS FIRST, customer_id NULLS FIRST) AS r_score,
        ntile(5) OVER (ORDER BY frequency, customer_id NULLS FIRST) AS f_score,
        ntile(5) OVER (ORDER BY revenue NULLS FIRST, customer_id NULLS FIRST) AS m_score
    FROM metrics
),
best AS (
    SELECT stock_code, sum(revenue) AS revenue FROM sold GROUP BY stock_code
    ORDER BY 2 DESC NULLS LAST, stock_code NULLS FIRST
    LIMIT 10
)
SELECT mart, year, month, stock_code, country_name, customer_id, recency, frequency, segment,
    round(revenue, 2)::DECIMAL(18, 2) AS amount
FROM (
    SELECT 'revenue_monthly' AS mart, year, month, sum(revenue) AS revenue FROM sold GROUP BY year, month
    UNION ALL BY NAME
    SELECT 'revenue_country' AS mart, country_name, sum(revenue) AS revenue FROM sold GROUP BY country_name
    UNION ALL BY NAME
    SELECT 'product_revenue_performance' AS mart, * FROM best
    UNION ALL BY NAME
    SELECT 'rfm_analysis' AS mart, * FROM scored JOIN ${score_segments} USING (r_score, f_score, m_score)
)
