-- The product dimension at two moments, side by side.
WITH moments (name, moment) AS (
    VALUES ('old', TIMESTAMPTZ '2019-08-15 00:00:00+00'), ('new', TIMESTAMPTZ '2019-12-02 00:00:00+00')
),
valid AS (
    SELECT DISTINCT ON (name, stock_code) name, stock_code, product_key, description
    FROM prior_dim_product JOIN moments ON start_date <= moment AND (end_date IS NULL OR end_date > moment)
    ORDER BY name, stock_code, start_date DESC, product_key DESC
)
SELECT stock_code, o.product_key AS old_key, o.description AS old_description,
    n.product_key AS new_key, n.description AS new_description,
    CASE
        WHEN o.product_key IS NULL THEN 'added'
        WHEN n.product_key IS NULL THEN 'removed'
        WHEN o.description IS NOT DISTINCT FROM n.description THEN 'same'
        ELSE 'changed'
    END AS status
FROM (FROM valid WHERE name = 'old') o FULL JOIN (FROM valid WHERE name = 'new') n USING (stock_code)
