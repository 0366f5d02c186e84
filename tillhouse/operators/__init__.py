"""Generic DataFrame operators, parameterized by column name and independent of the shop schema.

All operators assume that data may be skewed, with one key holding a large share of the rows.
"""
