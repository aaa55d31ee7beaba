-- The sold lines that have a customer and a date, with their month.
SELECT *, date_trunc('month', day)::DATE AS month_start
FROM ${sold_lines}
WHERE customer_id IS NOT NULL AND day IS NOT NULL
