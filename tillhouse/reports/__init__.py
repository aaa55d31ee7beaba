"""Exact and approximate dashboard reports on revenue, products, orders and customers."""
