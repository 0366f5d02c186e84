"""Parquet table layouts that speed up common lookups through partition pruning and data skipping."""
