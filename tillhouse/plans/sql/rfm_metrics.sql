-- Recency, frequency and spend per customer of the lines.
SELECT customer_id, min(day) AS first_day, max(day) AS last_day,
    (max(max(day)) OVER () + 1 - max(day))::INT AS recency,
    count(DISTINCT invoice) AS frequency, round(sum(revenue), 2)::DECIMAL(18, 2) AS monetary
FROM ${sold_lines}
GROUP BY customer_id
