"""Retail analytics and sales warehousing on PySpark."""

__version__ = "0.1.0"
