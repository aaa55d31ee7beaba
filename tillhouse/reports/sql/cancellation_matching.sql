-- Each cancelled line with the latest earlier sale of that product to that customer.
WITH cancelled AS (SELECT *, row_number() OVER () AS line FROM ${dated_lines} WHERE starts_with(invoice, 'C'))
SELECT c.invoice, c.stock_code, c.customer_id, c.invoice_date, c.quantity, s.invoice AS sale_invoice,
    s.invoice_date AS sale_date, s.quantity AS sale_quantity, (c.day - s.day)::INT AS days_between
FROM cancelled c
LEFT JOIN ${sold_lines} s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
    AND s.quantity > 0 AND s.invoice_date <= c.invoice_date
QUALIFY row_number() OVER (PARTITION BY line ORDER BY s.invoice_date DESC, s.invoice DESC, s.quantity DESC) = 1
