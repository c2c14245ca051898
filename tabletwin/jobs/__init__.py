"""Predefined jobs for a reconciliation desk's tables and an order-entry star schema.

Each job takes a SparkSession and the directory of the Parquet tables, and returns a DataFrame. Jobs that write
files also take a ``work_dir``, which defaults to a scratch directory that lasts for the application's lifetime.
The ``*_sql`` modules define equivalent DuckDB reference queries, and the tests compare the results.
"""
