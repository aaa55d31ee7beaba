-- The lines that count as revenue.
SELECT * FROM ${dated_lines} WHERE NOT starts_with(invoice, 'C')
