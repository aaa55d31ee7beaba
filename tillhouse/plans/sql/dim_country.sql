-- Each country once.
SELECT row_number() OVER (ORDER BY country) AS country_key, country AS country_name,
    true AS is_current, TIMESTAMPTZ '2021-02-02 00:00:00+00' AS start_date, NULL::TIMESTAMPTZ AS end_date
FROM invoice_lines
WHERE country IS NOT NULL
GROUP BY country
