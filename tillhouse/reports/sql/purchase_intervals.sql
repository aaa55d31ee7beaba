-- The gaps between each repeat customer's purchase days.
WITH days AS (SELECT DISTINCT customer_id, day FROM ${customer_purchases}),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap, max(day) OVER () + 1 AS anchor
    FROM days
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
    max(gap)::INT AS max_gap, min(anchor - day)::INT AS days_since_last, days_since_last > 2 * median_gap AS overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
