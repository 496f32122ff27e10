"""Predefined queries over a data directory containing the standard tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a new
output path in the session's shared directory. Where the result can be expressed in SQL, a constant
next to the function holds the equivalent DuckDB query, and the tests compare the two results.
"""
