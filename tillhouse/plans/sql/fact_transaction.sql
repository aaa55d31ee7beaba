-- Every sold line with the keys of a first load.
SELECT row_number() OVER (
        ORDER BY invoice, customer_key NULLS FIRST, product_key NULLS FIRST, country_key NULLS FIRST,
            date_key NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST
    ) AS transaction_key,
    customer_key, product_key, country_key, date_key, invoice, quantity, price,
    revenue::DECIMAL(18, 4) AS revenue, s.day AS invoice_date_date
FROM ${sold_lines} s
LEFT JOIN ${dim_customer} c ON s.customer_id = c.customer_id
LEFT JOIN ${dim_product} p ON s.stock_code = p.stock_code
LEFT JOIN ${dim_country} n ON s.country = n.country_name
LEFT JOIN ${dim_date} d ON s.day = d.date
