-- Daily revenue per country, split by whether a line was loaded within a week.
SELECT day AS invoice_day, country,
    count(*) FILTER (NOT late) AS lines,
    round(coalesce(sum(revenue) FILTER (NOT late), 0), 2)::DECIMAL(18, 2) AS total_revenue,
    count(*) FILTER (late) AS late_lines,
    round(coalesce(sum(revenue) FILTER (late), 0), 2)::DECIMAL(18, 2) AS late_revenue
FROM (SELECT *, timezone('UTC', ingestion_time)::DATE - day > 7 AS late FROM ${sold_lines})
WHERE day IS NOT NULL
GROUP BY day, country
