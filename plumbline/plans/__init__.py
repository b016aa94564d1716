"""Predefined queries over a directory of raw Parquet tables.

Every public function takes ``(spark, folder)`` and returns a DataFrame. Each module has a companion
``*_sql.py`` with equivalent DuckDB queries, which the tests use as a reference.
"""
