"""CSV ingestion and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabletwin.jobs.datasets import RECON
from tabletwin.operators import cleaning
from tabletwin.runtime import run_concurrently, scratch_dir, create_local_df, spread
from tabletwin.sources import files
from tabletwin.sources.csv_export import export_tables, read_exported_table
from tabletwin.sources.csv_ingest import StagingArea, explain_types
from tabletwin.sources.csv_records import read_raw_folder
from tabletwin.sources.landing import land_files
from tabletwin.sources.parquet import read_table, read_tables

ITEM_COLUMNS = (
    "item_id string, exception_id string, account_number string, sub_account_number string, "
    "source_application string, source_application_instance string, item_type string, reason_code string, "
    "executive_reason_code string, quantity bigint, amount double, fee double, booked_at timestamp_ntz, "
    "received_at timestamp_ntz, narrative string"
)


def create_landing_folder(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> str:
    """Write the source files that match ``condition`` to a new landing folder and return its path."""
    landing_dir = scratch_dir(spark, "landing")
    land_files(
        spread(read_table(spark, data_dir, "csv_files")).filter(condition), landing_dir
    )
    return landing_dir


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the landing folder as typed tables and list each column with its type, row count and null count."""
    staging = StagingArea(spark, work_dir or scratch_dir(spark, "staging"))
    staging.ingest(create_landing_folder(spark, data_dir))
    return staging.describe()


def quarantined_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the landing folder using the declared items schema, and return the quarantined records with reasons."""
    staging = StagingArea(spark, work_dir or scratch_dir(spark, "staging"))
    staging.ingest(
        create_landing_folder(spark, data_dir),
        {"items": StructType.fromDDL(ITEM_COLUMNS)},
    )
    return staging.quarantine().drop("file")


def reingest_replace_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: str = "2025-01-01",
) -> DataFrame:
    """Ingest the files from before ``cutover``, overwrite with the later ones, and compare the staged row counts."""
    staging = StagingArea(spark, work_dir or scratch_dir(spark, "staging"))
    before_cutover = f"arrived_at < TIMESTAMP_NTZ '{cutover}'"
    first_batch_dir, second_batch_dir = run_concurrently(
        spark,
        lambda: create_landing_folder(spark, data_dir, before_cutover),
        lambda: create_landing_folder(spark, data_dir, f"NOT {before_cutover}"),
    )
    first_batch_counts = staging.ingest(first_batch_dir)
    second_batch_counts = staging.ingest(second_batch_dir)
    return create_local_df(
        spark,
        [
            (
                table,
                first_batch_counts.get(table),
                row_count,
                table in second_batch_counts,
            )
            for table, row_count in staging.row_counts().items()
        ],
        "table_name string, rows_before bigint, rows_after bigint, is_current boolean",
    )


def read_csv_keep_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw records in the landing folder, flagging those whose field count differs from their header's."""
    return read_raw_folder(spark, create_landing_folder(spark, data_dir)).drop("file")


def read_csv_declared_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the items with a declared schema, quarantining records that do not conform to it."""
    landing_dir = create_landing_folder(spark, data_dir, "file_name = 'items.csv'")
    files.make_folder(spark, files.join(landing_dir, "items.csv"))
    staging = StagingArea(spark, work_dir or scratch_dir(spark, "staging"))
    staging.ingest(
        landing_dir, {"items": StructType.fromDDL(ITEM_COLUMNS)}, keep_file_id=True
    )
    return staging.tables()["items"]


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV column's values by inferred type, with an example value for each type."""
    return explain_types(spark, create_landing_folder(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with empty strings replaced by null."""
    return cleaning.empty_string_to_null(read_table(spark, data_dir, "recon_items"))


def export_csv_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Export the private tables as CSV, then read back and return the items table."""
    tables = {
        table: spread(df) for table, df in read_tables(spark, data_dir, RECON).items()
    }
    paths = export_tables(tables, work_dir or scratch_dir(spark, "export"), force)
    return read_exported_table(spark, paths["recon_items"])
