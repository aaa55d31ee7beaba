-- The stored fact with each known key replaced by that of its member's last version.
WITH customers AS (
    SELECT customer_key,
        first(customer_key) OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_key DESC) AS latest
    FROM prior_dim_customer
),
products AS (
    SELECT product_key,
        first(product_key) OVER (PARTITION BY stock_code ORDER BY start_date DESC, product_key DESC) AS latest
    FROM prior_dim_product
),
countries AS (
    SELECT country_key,
        first(country_key) OVER (PARTITION BY country_name ORDER BY start_date DESC, country_key DESC) AS latest
    FROM prior_dim_country
),
dates AS (
    SELECT date_key, first(date_key) OVER (PARTITION BY date ORDER BY start_date DESC, date_key DESC) AS latest
    FROM prior_dim_date
)
SELECT f.* REPLACE (
    coalesce(customers.latest, f.customer_key) AS customer_key,
    coalesce(products.latest, f.product_key) AS product_key,
    coalesce(countries.latest, f.country_key) AS country_key,
    coalesce(dates.latest, f.date_key) AS date_key
)
FROM prior_fact f
LEFT JOIN customers USING (customer_key)
LEFT JOIN products USING (product_key)
LEFT JOIN countries USING (country_key)
LEFT JOIN dates USING (date_key)
