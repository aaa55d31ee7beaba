-- What the five published silver tables look like.
SELECT 'dim_customer' AS table_name, count(*) AS row_count,
    'customer_key,customer_id,country_name,is_current,start_date,end_date' AS column_names,
    NULL::VARCHAR AS partitioned_by, 'country_name' AS clustered_by,
    'silver' AS layer, 'dimension' AS table_type, 'customer' AS entity
FROM prior_dim_customer
UNION ALL
SELECT 'dim_product', count(*), 'product_key,stock_code,description,is_current,start_date,end_date',
    NULL, 'stock_code', 'silver', 'dimension', 'product'
FROM prior_dim_product
UNION ALL
SELECT 'dim_country', count(*), 'country_key,country_name,is_current,start_date,end_date',
    NULL, NULL, 'silver', 'dimension', 'country'
FROM prior_dim_country
UNION ALL
SELECT 'dim_date', count(*),
    'date_key,date,year,month,day,day_of_week,week_of_year,quarter,is_current,start_date,end_date',
    NULL, 'year,month', 'silver', 'dimension', 'date'
FROM prior_dim_date
UNION ALL
SELECT 'fact_transaction', count(*),
    'transaction_key,customer_key,product_key,country_key,date_key,invoice,quantity,price,revenue,invoice_date_date',
    'invoice_date_date', 'customer_key,product_key,country_key', 'silver', 'fact', 'transaction'
FROM prior_fact
