-- Every fact row with the attributes of the versions that it points at, and its customer's published segment.
SELECT transaction_key, invoice, customer_id, home.country_name AS home_country, segment, stock_code, description,
    sold_in.country_name, quantity, price, revenue, invoice_date_date
FROM prior_fact
LEFT JOIN prior_dim_customer home USING (customer_key)
LEFT JOIN prior_dim_product USING (product_key)
LEFT JOIN prior_dim_country sold_in USING (country_key)
LEFT JOIN ${rfm_analysis} USING (customer_id)
