-- The data lines of the raw files, split into fields and typed.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM invoice_csv
    WHERE line_no <> 1 AND regexp_matches(raw_line, '\S')
)
SELECT *,
    fields[1] AS invoice,
    fields[2] AS stock_code,
    fields[3] AS description,
    TRY_CAST(regexp_extract(fields[4], '^[+-]?\d+$') AS INTEGER) AS quantity,
    timezone('UTC', try_strptime(fields[5], '%Y-%m-%d %H:%M:%S')) AS invoice_date,
    TRY_CAST(regexp_extract(fields[6], '^[+-]?[\d.]+$') AS DECIMAL(18, 4)) AS price,
    TRY_CAST(regexp_extract(fields[7], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id,
    fields[8] AS country
FROM split
