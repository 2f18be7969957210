"""Predefined queries, each a function of ``(spark, sf_dir)`` that returns a DataFrame.

``sf_dir`` is the source directory, which contains each input table as ``<name>.parquet``. It is
read-only: queries that load or export data use a copy in the session's shared scratch directory.
Where a query can be expressed in SQL, the equivalent DuckDB statement is defined next to it as a
constant, and the tests compare their results.
"""
