"""Read datasets stored as one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tabletwin.runtime import for_each
from tabletwin.schema import Tables
from tabletwin.sources import files


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(
        files.without_globbing(files.join(folder, f"{table}.parquet"))
    )


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[str], prefix: str = ""
) -> Tables:
    """Read the given tables. ``prefix`` applies to the file names but not to the returned table names."""
    return for_each(
        spark, tables, lambda table: read_table(spark, folder, prefix + table)
    )
