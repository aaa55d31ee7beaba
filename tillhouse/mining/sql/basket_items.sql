-- Each sold invoice with each of its stock codes, once.
SELECT DISTINCT invoice, stock_code FROM ${sold_lines} WHERE stock_code IS NOT NULL
