-- The fact of a first load, with every key moved past the stored ones.
SELECT * REPLACE (
    customer_key + (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer) AS customer_key,
    product_key + (SELECT coalesce(max(product_key), 0) FROM prior_dim_product) AS product_key,
    country_key + (SELECT coalesce(max(country_key), 0) FROM prior_dim_country) AS country_key,
    date_key + (SELECT coalesce(max(date_key), 0) FROM prior_dim_date) AS date_key)
FROM ${fact_transaction}
