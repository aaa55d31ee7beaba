-- The lines, load months and amount of each invoice day.
SELECT day AS invoice_date_date, count(*) AS lines,
    count(DISTINCT date_trunc('month', timezone('UTC', ingestion_time))) AS loads,
    round(sum(revenue), 2)::DECIMAL(18, 2) AS total_amount
FROM ${dated_lines}
GROUP BY day
