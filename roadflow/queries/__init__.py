"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a
job write its output to a new directory under ``spark.checkpoint.dir``, then read it back.

Where a query can be expressed in plain SQL, the ``<NAME>_SQL`` constant next to it holds the
DuckDB equivalent. The tests check that both produce the same result.
"""
