-- The products that differ between an invoice's first and last delivery.
WITH sendings AS (
    SELECT *, min(ingestion_time) OVER (PARTITION BY invoice) AS first_sent,
        max(ingestion_time) OVER (PARTITION BY invoice) AS last_sent,
        ingestion_time = first_sent AS is_old, ingestion_time = last_sent AS is_new
    FROM ${dated_lines}
    WHERE invoice IS NOT NULL
),
compared AS (
    SELECT invoice, stock_code, first_sent, last_sent,
        CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_and(is_old) THEN 'removed' ELSE 'changed' END AS status,
        coalesce(sum(quantity) FILTER (is_old), 0)::BIGINT AS old_units,
        coalesce(sum(quantity) FILTER (is_new), 0)::BIGINT AS new_units,
        coalesce(sum(CASE WHEN is_new THEN revenue ELSE -revenue END), 0)::DECIMAL(18, 4) AS revenue_change
    FROM sendings
    WHERE is_old <> is_new
    GROUP BY invoice, stock_code, first_sent, last_sent
)
SELECT * FROM compared WHERE status <> 'changed' OR old_units <> new_units OR revenue_change <> 0
