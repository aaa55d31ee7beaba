-- The rows of the four marts together.
SELECT mart, year, month, stock_code, description, country_name, customer_id, segment,
    coalesce(total_revenue, monetary) AS amount
FROM (
    SELECT 'revenue_monthly' AS mart, * FROM ${revenue_monthly}
    UNION ALL BY NAME
    SELECT 'product_revenue_performance' AS mart, * FROM ${product_revenue_performance}
    UNION ALL BY NAME
    SELECT 'revenue_country' AS mart, * FROM ${revenue_country}
    UNION ALL BY NAME
    SELECT 'rfm_analysis' AS mart, * FROM ${rfm_analysis}
)
