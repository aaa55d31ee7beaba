-- Monthly revenue by the customer's country at the start of the day of sale.
WITH candidates AS (
    SELECT f.*, v.country_name,
        coalesce(timezone('UTC', v.start_date) <= f.invoice_date_date::TIMESTAMP, false) AS started,
        row_number() OVER (PARTITION BY transaction_key ORDER BY v.start_date, v.customer_key) AS place
    FROM prior_fact f
    LEFT JOIN prior_dim_customer c ON f.customer_key = c.customer_key
    LEFT JOIN prior_dim_customer v ON c.customer_id = v.customer_id
),
chosen AS (
    SELECT DISTINCT ON (transaction_key) * FROM candidates WHERE started OR place = 1
    ORDER BY transaction_key, place DESC
)
SELECT date_trunc('month', invoice_date_date)::DATE AS month_start, country_name AS home_country,
    count(*) AS lines, round(sum(revenue), 2)::DECIMAL(18, 2) AS total_revenue
FROM chosen
GROUP BY ALL
