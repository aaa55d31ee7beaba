-- The raw lines with a wrong number of fields or an unreadable one.
SELECT file_name, line_no, raw_line, len(fields)::INT AS field_count,
    concat_ws(',',
        CASE WHEN len(fields) <> 8 THEN 'field_count' END,
        CASE WHEN fields[4] IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
        CASE WHEN fields[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date' END,
        CASE WHEN fields[6] IS NOT NULL AND price IS NULL THEN 'price' END,
        CASE WHEN fields[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END
    ) AS faults
FROM ${parsed_lines}
WHERE faults <> ''
