-- Each invoice month's sales by the days that they took to arrive.
SELECT date_trunc('month', day)::DATE AS month_start, (timezone('UTC', ingestion_time)::DATE - day)::INT AS delay_days,
    count(*) AS lines, round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS total_revenue,
    sum(count(*)) OVER (PARTITION BY month_start ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY month_start) AS arrived_share
FROM ${sold_lines}
WHERE day IS NOT NULL
GROUP BY month_start, delay_days
