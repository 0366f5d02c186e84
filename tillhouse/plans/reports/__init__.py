"""Shared views, and reports on customers, products, orders and the warehouse."""
