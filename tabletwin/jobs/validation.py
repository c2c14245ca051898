"""Jobs that validate and repair an externally generated synthetic dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.jobs.datasets import (
    COPY,
    COPY_LINKS,
    desk_keys,
    desk_links,
    read_real_and_synthetic,
    union_tables,
)
from tabletwin.operators import integrity
from tabletwin.operators.validation import ValidationReport
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.runtime import scratch_dir
from tabletwin.sources.parquet import read_tables


def _write_report(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> ValidationReport:
    real_tables, synthetic_tables = read_real_and_synthetic(spark, data_dir)
    settings = Settings(
        work_dir or scratch_dir(spark, "validation"),
        primary_keys=desk_keys(),
        links=desk_links(),
    )
    synthesis = Synthesis(spark, settings, real_tables)
    synthesis.setup()
    synthesis.validate(synthetic_tables)
    return synthesis.report()


def validation_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the schema, referential integrity and cardinality report as JSON and Markdown, and return its findings."""
    return _write_report(spark, data_dir, work_dir).findings(spark)


def validation_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the report and return one summary row per relationship, including the overall check results."""
    return _write_report(spark, data_dir, work_dir).summary(spark)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values in the synthetic tables that have no matching parent row."""
    return integrity.find_orphans(read_tables(spark, data_dir, COPY), COPY_LINKS)


def prune_orphans_cascade(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the synthetic tables without orphans, quarantine the removed rows, and return their counts per item."""
    output_dir = work_dir or scratch_dir(spark, "repair")
    repaired = integrity.repair_dataset(
        read_tables(spark, data_dir, COPY), COPY_LINKS, output_dir
    )
    removed_df = union_tables(
        {
            table: df.select("item_id", "round_no")
            for table, df in repaired.removed.items()
        }
    )
    return removed_df.groupBy("table_name", "item_id", "round_no").agg(
        F.count("*").alias("removed_rows")
    )
