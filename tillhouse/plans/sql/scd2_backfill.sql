-- The customers' country history, as if every delivery had been loaded in turn.
WITH seen AS (
    SELECT DISTINCT ON (customer_id, ingestion_time) customer_id, country, ingestion_time AS start_date
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND country IS NOT NULL
    ORDER BY customer_id, ingestion_time, invoice_date DESC NULLS LAST, country
),
changes AS (
    FROM seen QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY start_date)
)
SELECT row_number() OVER (ORDER BY start_date, customer_id) AS customer_key, customer_id, country AS country_name,
    lead(start_date) OVER timeline IS NULL AS is_current, start_date, lead(start_date) OVER timeline AS end_date
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY start_date)
