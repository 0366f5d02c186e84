"""Data quality checks that find constraint violations in the shop, its feeds and the warehouse."""
