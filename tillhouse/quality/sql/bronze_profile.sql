-- A profile of each source column. A cell's place is its rank in the order of the column's own type.
WITH cells (column_name, value, place) AS (
    SELECT 'invoice', invoice, rank() OVER (ORDER BY invoice) FROM invoice_lines
    UNION ALL SELECT 'stock_code', stock_code, rank() OVER (ORDER BY stock_code) FROM invoice_lines
    UNION ALL SELECT 'description', description, rank() OVER (ORDER BY description) FROM invoice_lines
    UNION ALL SELECT 'quantity', quantity::VARCHAR, rank() OVER (ORDER BY quantity) FROM invoice_lines
    UNION ALL SELECT 'invoice_date', strftime(timezone('UTC', invoice_date), '%Y-%m-%d %H:%M:%S'),
        rank() OVER (ORDER BY invoice_date) FROM invoice_lines
    UNION ALL SELECT 'price', price::VARCHAR, rank() OVER (ORDER BY price) FROM invoice_lines
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR, rank() OVER (ORDER BY customer_id) FROM invoice_lines
    UNION ALL SELECT 'country', country, rank() OVER (ORDER BY country) FROM invoice_lines
),
counts AS (SELECT column_name, value, place, count(*) AS lines FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, (SELECT count(*) FROM invoice_lines) AS row_count,
    ((SELECT count(*) FROM invoice_lines) - coalesce(sum(lines), 0))::BIGINT AS null_count,
    count(value) AS distinct_count, arg_min(value, place) AS min_value, arg_max(value, place) AS max_value,
    first(value ORDER BY lines DESC, place) AS top_value, coalesce(max(lines), 0) AS top_count
FROM (DESCRIBE invoice_lines) LEFT JOIN counts USING (column_name)
WHERE column_name <> 'ingestion_time'
GROUP BY column_name
