"""Generic DataFrame operators, independent of the benefits domain.

All are designed for skewed data: tasks stay small even when one key has a large share of the rows.
"""
