-- Each customer once, with its latest country.
WITH latest AS (
    SELECT DISTINCT ON (customer_id) customer_id, country AS country_name
    FROM invoice_lines
    WHERE customer_id IS NOT NULL
    ORDER BY customer_id, ingestion_time DESC, country IS NULL, invoice_date DESC NULLS LAST, country
)
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *,
    true AS is_current, TIMESTAMPTZ '2021-02-02 00:00:00+00' AS start_date, NULL::TIMESTAMPTZ AS end_date
FROM latest
