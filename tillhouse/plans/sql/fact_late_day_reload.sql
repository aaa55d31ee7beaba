-- Each invoice day, and what the loads of 2021 did to it.
SELECT day AS invoice_date_date, count(*) AS lines,
    count(*) FILTER (ingestion_time >= TIMESTAMPTZ '2021-01-01 00:00:00+00') AS new_lines,
    round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue,
    CASE new_lines WHEN 0 THEN 'kept' WHEN lines THEN 'added' ELSE 'rewritten' END AS action
FROM ${sold_lines}
GROUP BY day
