-- The published segments by home country.
WITH homes AS (
    SELECT customer_id, last(country_name ORDER BY customer_key) AS home_country
    FROM prior_dim_customer
    WHERE is_current
    GROUP BY customer_id
)
SELECT segment, home_country, count(*) AS customers, sum(monetary)::DECIMAL(18, 2) AS total_revenue,
    avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
    count(*) / sum(count(*)) OVER (PARTITION BY home_country) AS country_share
FROM ${rfm_analysis} LEFT JOIN homes USING (customer_id)
GROUP BY segment, home_country
