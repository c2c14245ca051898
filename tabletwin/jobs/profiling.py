"""Column profiling jobs for private and delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletwin.jobs.datasets import (
    COPY,
    COPY_KEYS,
    DESK_KEY_COLUMNS,
    RECON,
    RECON_KEYS,
    RECON_LINKS,
)
from tabletwin.operators import keys, profiling, relationships
from tabletwin.sources.parquet import read_tables


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, data types and null ratios for every private and delivered table."""
    return profiling.table_summary(read_tables(spark, data_dir, [*RECON, *COPY]))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, distinct and null counts for every column, including full document text."""
    return profiling.column_stats(read_tables(spark, data_dir, [*RECON, "documents"]))


def approx_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column as a cheap way to shortlist candidate keys."""
    return profiling.approx_column_stats(
        read_tables(spark, data_dir, [*RECON, "orders", "lineitem"])
    )


def composite_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of distinct pairs and rows with a null for each column pair in items and in matches."""
    return profiling.composite_stats(
        read_tables(spark, data_dir, ["recon_items", "recon_matches"])
    )


def value_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile identifier formats. Rare formats indicate malformed keys, and masking preserves all formats."""
    tables = read_tables(spark, data_dir, RECON)
    identifiers = {*DESK_KEY_COLUMNS, "match_id", "client"}
    columns = [
        (table, column)
        for table, df in tables.items()
        for column in df.columns
        if column in identifiers
    ]
    return profiling.value_formats(tables, columns)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between categorical columns in accounts and in items.

    Strongly dependent pairs should be modeled as tied columns.
    """
    tables = read_tables(spark, data_dir, ["recon_accounts", "recon_items"])
    categorical_columns = {
        table: [
            name
            for name, dtype in df.dtypes[1:]
            if dtype == "string" and name != "narrative"
        ]
        for table, df in tables.items()
    }
    return profiling.column_dependencies(tables, categorical_columns)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in private and delivered tables, with the number of distinct rows per key."""
    primary_keys = {table: key for table, (key,) in (RECON_KEYS | COPY_KEYS).items()}
    return keys.find_duplicate_keys(
        read_tables(spark, data_dir, primary_keys), primary_keys
    )


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cardinality, childless parents, null and orphan rows, and maximum fanout per confirmed relationship."""
    return relationships.link_cardinality(
        read_tables(spark, data_dir, RECON), RECON_LINKS
    )


def approx_hot_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and exceptions referenced by at least 1% of the private or delivered items."""
    tables = read_tables(spark, data_dir, ["recon_items", "copy_items"])
    columns = [
        (table, column)
        for table in tables
        for column in ("account_number", "exception_id")
    ]
    return relationships.find_hot_foreign_keys(tables, columns)
