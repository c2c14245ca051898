"""Rule-based demo tables that match the private tables' row counts or reference their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletwin.jobs.datasets import DESK_KEY_COLUMNS, union_tables
from tabletwin.operators import demo
from tabletwin.operators.discovery import row_counts
from tabletwin.runtime import scratch_dir
from tabletwin.sources.csv_export import read_csv_folder
from tabletwin.sources.parquet import read_table, read_tables


def demo_accounts(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate demo accounts with the same row count as the private accounts table."""
    return demo.demo_accounts(
        spark, read_table(spark, data_dir, "recon_accounts").count(), seed
    )


def demo_exceptions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate demo exceptions with the same row count as the private exceptions table."""
    return demo.demo_exceptions(
        spark, read_table(spark, data_dir, "recon_exceptions").count(), seed
    )


def demo_items(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate demo items for the private exceptions, assigned to random private accounts."""
    exceptions, accounts = read_tables(
        spark, data_dir, ["recon_exceptions", "recon_accounts"]
    ).values()
    return demo.demo_items(exceptions, accounts, seed)


def demo_matched_items(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Randomly assign the private items to demo match groups."""
    matched = demo.demo_matched_items(read_table(spark, data_dir, "recon_items"), seed)
    return matched.select("item_id", "match_id", "match_type", "matched_date")


def generate_demo_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = 42,
    force: bool = False,
) -> DataFrame:
    """Write a demo dataset the size of the private one as CSV, and return the keys of every written row."""
    output_dir = work_dir or scratch_dir(spark, "demo")
    num_accounts, num_exceptions = row_counts(
        read_tables(spark, data_dir, ["recon_accounts", "recon_exceptions"])
    ).values()
    demo.write_demo_dataset(
        spark, output_dir, num_accounts, num_exceptions, seed, force
    )
    return union_tables(read_csv_folder(spark, output_dir)).select(
        "table_name", *DESK_KEY_COLUMNS, "match_id"
    )
