"""Structured Streaming versions of the shop and warehouse jobs."""
