-- The versions of all four stored dimensions.
SELECT 'customer' AS dimension, customer_key AS surrogate_key, customer_id::VARCHAR AS member,
    is_current, start_date, end_date
FROM prior_dim_customer
UNION ALL
SELECT 'product', product_key, stock_code, is_current, start_date, end_date FROM prior_dim_product
UNION ALL
SELECT 'country', country_key, country_name, is_current, start_date, end_date FROM prior_dim_country
UNION ALL
SELECT 'date', date_key, date::VARCHAR, is_current, start_date, end_date FROM prior_dim_date
