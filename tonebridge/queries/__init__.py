"""Predefined queries over a directory of the standard tables. Each takes ``(spark, data_dir)``.

Queries that write output use a unique path under the shared directory. Queries that can be expressed in plain SQL
have a matching ``*_SQL`` constant in the DuckDB dialect, and the tests compare the two results.
"""
