-- The streamed fact once its unknown members have been numbered, in order, after the largest stored key.
SELECT * REPLACE (
    CASE WHEN customer_id IS NOT NULL THEN coalesce(
        customer_key,
        (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer)
            + dense_rank() OVER (PARTITION BY customer_key ORDER BY customer_id NULLS LAST)
    ) END AS customer_key,
    CASE WHEN stock_code IS NOT NULL THEN coalesce(
        product_key,
        (SELECT coalesce(max(product_key), 0) FROM prior_dim_product)
            + dense_rank() OVER (PARTITION BY product_key ORDER BY stock_code NULLS LAST)
    ) END AS product_key,
    CASE WHEN country IS NOT NULL THEN coalesce(
        country_key,
        (SELECT coalesce(max(country_key), 0) FROM prior_dim_country)
            + dense_rank() OVER (PARTITION BY country_key ORDER BY country NULLS LAST)
    ) END AS country_key,
    false AS unresolved
)
FROM ${stream_fact_load}
