"""Warehouse pipelines: bronze invoice lines, the silver star schema with SCD2 history, and the gold marts."""
