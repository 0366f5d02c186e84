"""Table I/O: Parquet databases with atomic commits, and shared scratch space."""
