-- Sales that the same customer cancelled within 24 hours.
SELECT DISTINCT customer_id, stock_code, s.invoice AS sale_invoice, c.invoice AS cancel_invoice
FROM ${sold_lines} s JOIN invoice_lines c USING (customer_id, stock_code)
WHERE starts_with(c.invoice, 'C') AND s.quantity > 0
    AND c.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOURS
