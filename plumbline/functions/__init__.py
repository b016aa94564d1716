"""Builders for row-level Spark SQL expressions.

Functions take and return SQL expression strings for use with ``selectExpr``, ``where`` or ``F.expr``.
These compose with f-strings and are sent to the JVM in a single call, regardless of the number of columns.
"""
