-- The product history with every version ending where the next begins.
SELECT product_key, stock_code, description, next_start IS NULL AS is_current, start_date, next_start AS end_date,
    p.is_current <> (next_start IS NULL) OR p.end_date IS DISTINCT FROM next_start AS repaired
FROM (
    SELECT *, lead(start_date) OVER (PARTITION BY stock_code ORDER BY start_date, product_key) AS next_start
    FROM prior_dim_product
) p
