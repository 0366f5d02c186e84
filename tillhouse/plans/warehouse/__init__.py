"""Load and maintain the sales warehouse: calendar, staging, dimension and fact tables."""
