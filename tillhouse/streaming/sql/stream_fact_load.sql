-- Sold lines with the open keys of the stored dimensions.
SELECT invoice, stock_code, customer_id, country, customer_key, product_key, country_key, quantity, price,
    revenue::DECIMAL(18, 4) AS revenue, day AS invoice_date_date,
    (customer_id IS NOT NULL AND customer_key IS NULL)
        OR (stock_code IS NOT NULL AND product_key IS NULL)
        OR (country IS NOT NULL AND country_key IS NULL) AS unresolved
FROM (
    SELECT *,
        (SELECT max(customer_key) FROM prior_dim_customer WHERE is_current AND customer_id = s.customer_id)
            AS customer_key,
        (SELECT max(product_key) FROM prior_dim_product WHERE is_current AND stock_code = s.stock_code)
            AS product_key,
        (SELECT max(country_key) FROM prior_dim_country WHERE is_current AND country_name = s.country)
            AS country_key
    FROM ${sold_lines} s
)
