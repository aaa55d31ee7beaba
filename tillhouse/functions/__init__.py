"""Column expressions for shared business logic: dates, monetary amounts, sales and customer segments."""
