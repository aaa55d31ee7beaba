-- What each month of loads added to each invoice month.
WITH added AS (
    SELECT date_trunc('month', day)::DATE AS invoice_month,
        date_trunc('month', timezone('UTC', ingestion_time))::DATE AS load_month,
        count(*) AS added_lines, coalesce(sum(revenue), 0) AS revenue
    FROM ${sold_lines}
    GROUP BY ALL
)
SELECT invoice_month, load_month, added_lines, round(revenue, 2)::DECIMAL(18, 2) AS added_revenue,
    round(sum(revenue) OVER so_far, 2)::DECIMAL(18, 2) AS total_revenue,
    load_month > min(load_month) OVER so_far AS is_restatement
FROM added
WINDOW so_far AS (PARTITION BY invoice_month ORDER BY load_month)
