"""Jobs for fitting distributions and training dataset models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletwin.jobs.datasets import (
    DESK_KEY_COLUMNS,
    RECON,
    RECON_KEYS,
    RECON_LINKS,
    STAR_TABLES,
    STAR_KEYS,
    STAR_LINKS,
    union_tables,
)
from tabletwin.model import categorical, copula, hierarchy, numeric
from tabletwin.model.dataset import DatasetModel
from tabletwin.model.incremental import RunningCounts
from tabletwin.operators import relationships
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.runtime import for_each, materialize, scratch_dir
from tabletwin.schema import Tables
from tabletwin.sources.parquet import read_table, read_tables

ITEM_MEASURES = ("item_type", "reason_code", "quantity", "amount", "fee", "booked_at")


def fit_numeric_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and null rates for all numeric, date and timestamp columns in the private tables."""
    tables = read_tables(spark, data_dir, RECON)
    return numeric.exact_percentiles(tables, numeric.ordered_columns(tables))


def approx_numeric_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the largest numeric columns in one pass, with at most 0.1% rank error."""
    columns_by_table = {
        "recon_items": ("quantity", "amount", "fee"),
        "lineitem": ("l_quantity", "l_extendedprice", "l_discount"),
        "orders": ("o_totalprice",),
    }
    columns = [
        (table, column) for table, names in columns_by_table.items() for column in names
    ]
    return numeric.approx_percentiles(
        read_tables(spark, data_dir, columns_by_table), columns
    )


def fit_category_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sampling interval for each value of the non-key string and boolean columns in the private tables."""
    tables = read_tables(spark, data_dir, RECON)
    columns = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype in ("string", "boolean") and name not in DESK_KEY_COLUMNS
    ]
    return categorical.category_intervals(tables, columns)


def fit_copula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute copula correlations between item categories, amounts and booking time."""
    return copula.score_correlations(
        read_table(spark, data_dir, "recon_items"), ITEM_MEASURES
    )


def fanout_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rows per foreign key value for the reconciliation tables and order line items."""
    foreign_keys = relationships.child_key_columns([*RECON_LINKS, STAR_LINKS[0]])
    return relationships.fanout_distribution(
        read_tables(spark, data_dir, dict(foreign_keys)), foreign_keys
    )


def extend_parent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account and exception with its item count and the mean and standard deviation of item measures."""
    tables = read_tables(spark, data_dir, RECON)
    items = tables["recon_items"].select(*DESK_KEY_COLUMNS, "amount", "quantity")
    items = hierarchy.join_child_aggregates(
        items, "item_id", tables["recon_matches"], "item_id", "matches", {}
    )
    items = materialize(items.drop("item_id"))
    aggregates = hierarchy.mean_and_stddev_aggregates(
        items, ["amount", "quantity", "matches"]
    )

    def join_item_stats(table: str) -> DataFrame:
        (key,) = RECON_KEYS[table]
        parents = tables[table].selectExpr(f"{key} AS parent_key").distinct()
        return hierarchy.join_child_aggregates(
            parents, "parent_key", items, key, "item_count", aggregates
        )

    return union_tables(
        for_each(spark, ["recon_accounts", "recon_exceptions"], join_item_stats),
        "parent_table",
    )


def train_and_reload_model(
    spark: SparkSession, tables: Tables, settings: Settings
) -> DatasetModel:
    """Confirm the schema, train and save the model, and return the reloaded model."""
    pipeline = Synthesis(spark, settings, tables)
    pipeline.setup()
    pipeline.train()
    return pipeline.model()


def train_hierarchical_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and describe one model of all private tables, with child tables conditioned on their parents."""
    settings = Settings(
        work_dir or scratch_dir(spark, "train"),
        primary_keys=RECON_KEYS,
        links=RECON_LINKS,
    )
    return (
        train_and_reload_model(spark, read_tables(spark, data_dir, RECON), settings)
        .describe()
        .drop("low", "high")
    )


def train_per_table_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save an independent model of each star schema table, with row and child counts, and describe its columns."""
    output_dir = work_dir or scratch_dir(spark, "train")
    settings = Settings(
        output_dir, primary_keys=STAR_KEYS, links=STAR_LINKS, method="independent"
    )
    summary = train_and_reload_model(
        spark, read_tables(spark, data_dir, STAR_TABLES), settings
    ).describe()
    return summary.filter("role != 'link'").drop("mean_children", "childless_share")


def fit_hierarchy_parameters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """For each parent in the star schema, the joint normal distribution of its own columns, its family sizes and
    the means and deviations of its descendants down to the order lines: one row per pair of parameters.
    """
    settings = Settings(
        work_dir or scratch_dir(spark, "train"),
        primary_keys=STAR_KEYS,
        links=STAR_LINKS,
    )
    summary = train_and_reload_model(
        spark, read_tables(spark, data_dir, STAR_TABLES), settings
    ).describe_copulas()
    return summary.filter(
        summary.table_name.isin(sorted({link.parent_table for link in STAR_LINKS}))
    )


def incremental_model_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count items received before October 2025, merge three incremental batches, and compare base and final counts."""
    items = read_table(spark, data_dir, "recon_items")
    categorical_columns = ["item_type", "reason_code", "executive_reason_code"]
    model = RunningCounts(
        spark,
        work_dir or scratch_dir(spark, "counts"),
        categorical_columns,
        ["exception_id"],
    )

    def read_counts(count_column: str) -> DataFrame:
        categories = model.category_counts().toDF("parameter", "bucket", count_column)
        return categories.union(
            model.size_histogram().selectExpr(
                "'items_per_exception'", "string(children)", "keys"
            )
        )

    october, november, december = (
        f"TIMESTAMP_NTZ '2025-{month}-01'" for month in (10, 11, 12)
    )
    model.merge("until September", items.filter(f"received_at < {october}"))
    base_counts = read_counts("base_count")
    model.merge(
        "October",
        items.filter(f"received_at >= {october} AND received_at < {november}"),
    )
    model.merge(
        "November",
        items.filter(f"received_at >= {november} AND received_at < {december}"),
    )
    model.merge("from December", items.filter(f"received_at >= {december}"))
    return base_counts.join(
        read_counts("final_count"), ["parameter", "bucket"], "full"
    ).fillna(0)
