"""The product data warehouse: source table, CDC log, staging, history, date dimension and data marts."""
