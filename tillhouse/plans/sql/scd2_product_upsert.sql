-- The product history after a load that gives every loaded member a new version.
WITH loaded AS ${dim_product},
stored AS (
    SELECT *, is_current AND EXISTS (FROM loaded l WHERE l.stock_code IS NOT DISTINCT FROM p.stock_code) AS closes
    FROM prior_dim_product p
)
SELECT * EXCLUDE (closes) REPLACE (
    is_current AND NOT closes AS is_current,
    CASE WHEN closes THEN TIMESTAMPTZ '2021-02-02 00:00:00+00' ELSE end_date END AS end_date)
FROM stored
UNION ALL
SELECT * REPLACE (product_key + (SELECT coalesce(max(product_key), 0) FROM prior_dim_product) AS product_key)
FROM loaded
