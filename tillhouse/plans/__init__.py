"""Batch pipelines for the shop and its warehouse, organized by domain.

In each domain, topic modules contain the transformation logic and `jobs` contains the entry points,
which take a Spark session and paths. `sql` provides equivalent DuckDB queries that the tests use
to verify job output. `views` and `constraints` are shared across domains.
"""
