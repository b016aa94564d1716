"""Domain-independent DataFrame operators.

They take DataFrames, column names and SQL expression strings, and are designed for skewed inputs in which
one key may account for a third of all rows.
"""
