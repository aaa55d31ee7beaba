-- Active customers and revenue by first month and months since.
WITH purchases AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM ${customer_purchases}
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS total_revenue
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
