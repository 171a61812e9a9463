"""Reports over a directory of Parquet tables.

Every report is a function of ``(spark, data_dir)`` that returns a DataFrame. The corresponding
``*_sql`` module defines the equivalent DuckDB query, which the tests use as a reference.
"""
