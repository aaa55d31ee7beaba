-- Sold, cancelled and net figures per product.
SELECT stock_code,
    coalesce(sum(quantity) FILTER (NOT cancels), 0)::BIGINT AS sold_units,
    coalesce(sum(quantity) FILTER (cancels), 0)::BIGINT AS cancelled_units,
    round(coalesce(sum(revenue) FILTER (NOT cancels), 0), 2)::DECIMAL(18, 2) AS sold_revenue,
    round(coalesce(sum(revenue) FILTER (cancels), 0), 2)::DECIMAL(18, 2) AS cancelled_revenue,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS net_revenue,
    CASE WHEN sold_units > 0 THEN -cancelled_units / sold_units END AS cancel_rate
FROM (SELECT *, starts_with(invoice, 'C') AS cancels FROM ${dated_lines} WHERE invoice IS NOT NULL)
GROUP BY stock_code
