-- New, retained, returned and lapsed customers per month.
WITH customers AS (
    SELECT list(DISTINCT month_start) AS months, min(month_start) AS joined, max(max(month_start)) OVER () AS last
    FROM ${customer_purchases}
    GROUP BY customer_id
),
since_joining AS (
    SELECT *, unnest(generate_series(joined, last, INTERVAL 1 MONTH))::DATE AS month_start FROM customers
),
states AS (
    SELECT month_start, month_start = joined AS is_new, list_contains(months, month_start) AS is_active,
        list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM since_joining
)
SELECT month_start, count(*) FILTER (is_active) AS active_customers, count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (is_active AND was_active) AS retained,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM states
GROUP BY month_start
