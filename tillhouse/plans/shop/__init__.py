"""Writes to the operational tables: setup, inserts, sales and maintenance."""
