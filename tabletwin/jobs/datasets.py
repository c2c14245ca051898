"""Input tables for the jobs, with their confirmed primary and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.model.dataset import DatasetModel
from tabletwin.runtime import run_concurrently, scratch_dir, union_all
from tabletwin.schema import Link, Tables
from tabletwin.sources import files
from tabletwin.sources.parquet import read_tables

DESK_KEYS = {
    "accounts": "account_number",
    "exceptions": "exception_id",
    "items": "item_id",
    "matches": "item_id",
}
DESK_KEY_COLUMNS = ("account_number", "exception_id", "item_id")


def desk_tables(prefix: str) -> list[str]:
    return [prefix + table for table in DESK_KEYS]


def desk_keys(prefix: str = "") -> dict[str, tuple[str]]:
    return {prefix + table: (key,) for table, key in DESK_KEYS.items()}


def desk_links(prefix: str = "") -> list[Link]:
    return [
        Link(f"{prefix}items", "exception_id", f"{prefix}exceptions", "exception_id"),
        Link(f"{prefix}items", "account_number", f"{prefix}accounts", "account_number"),
        Link(f"{prefix}matches", "item_id", f"{prefix}items", "item_id"),
    ]


# The private source dataset and a synthetic version delivered by a third party.
RECON = desk_tables("recon_")
RECON_KEYS = desk_keys("recon_")
RECON_LINKS = desk_links("recon_")
COPY = desk_tables("copy_")
COPY_KEYS = desk_keys("copy_")
COPY_LINKS = desk_links("copy_")

# The trading desk dataset, which has date and timestamp keys, a composite foreign key and circular references.
TRADING_KEYS = {
    "desk_batches": ("batch_id",),
    "desk_fixings": ("series_id", "fix_date"),
    "desk_deals": ("deal_id",),
}
TRADING_TABLES = list(TRADING_KEYS)
DEAL_BATCH = Link("desk_deals", "batch_id", "desk_batches", "batch_id")
DEAL_FIXING = Link(
    "desk_deals",
    ("priced_series", "priced_on"),
    "desk_fixings",
    ("series_id", "fix_date"),
)
DEAL_PREDECESSOR = Link("desk_deals", "rolled_from", "desk_deals", "deal_id")
FIXING_BATCH = Link("desk_fixings", "loaded_at", "desk_batches", "loaded_at")
BATCH_CONTROL_DEAL = Link("desk_batches", "control_deal_id", "desk_deals", "deal_id")
TRADING_LINKS = [
    DEAL_BATCH,
    DEAL_FIXING,
    DEAL_PREDECESSOR,
    FIXING_BATCH,
    BATCH_CONTROL_DEAL,
]
FIXING_SERIES = {"desk_fixings": TRADING_KEYS["desk_fixings"]}

STAR_KEYS = {
    "region": ("r_regionkey",),
    "nation": ("n_nationkey",),
    "customer": ("c_custkey",),
    "supplier": ("s_suppkey",),
    "part": ("p_partkey",),
    "orders": ("o_orderkey",),
    "lineitem": (),
}
STAR_TABLES = list(STAR_KEYS)
STAR_LINKS = [
    Link("lineitem", "l_orderkey", "orders", "o_orderkey"),
    Link("lineitem", "l_partkey", "part", "p_partkey"),
    Link("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    Link("orders", "o_custkey", "customer", "c_custkey"),
    Link("customer", "c_nationkey", "nation", "n_nationkey"),
    Link("supplier", "s_nationkey", "nation", "n_nationkey"),
    Link("nation", "n_regionkey", "region", "r_regionkey"),
]

# Measure columns (amounts, counts and rates) for tables that have more than one.
MEASURES = {
    "recon_items": ["quantity", "amount", "fee"],
    "desk_deals": ["notional", "premium"],
    "lineitem": ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
}


def read_real_and_synthetic(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[Tables]:
    """Read the real and the delivered synthetic desk tables, both keyed by unprefixed names such as 'items'."""
    names = tables or list(DESK_KEYS)
    return run_concurrently(
        spark,
        lambda: read_tables(spark, data_dir, names, "recon_"),
        lambda: read_tables(spark, data_dir, names, "copy_"),
    )


def read_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]]
) -> Tables:
    """Read each table in ``columns``, selecting only its listed columns."""
    return {
        table: df.select(*columns[table])
        for table, df in read_tables(spark, data_dir, columns).items()
    }


def save_and_reload(model: DatasetModel, work_dir: str | None) -> DatasetModel:
    """Save ``model`` to ``work_dir`` and reload it, so that sampled data has no lineage back to the real tables."""
    spark = model.dictionary.sparkSession
    model_dir = (
        files.join(work_dir, "model") if work_dir else scratch_dir(spark, "model")
    )
    model.save(model_dir)
    return DatasetModel.load(spark, model_dir)


def union_tables(tables: Tables, table_name_col: str = "table_name") -> DataFrame:
    """Union all tables into one DataFrame, tagging rows with their table name and filling missing columns with null."""
    return union_all(
        df.select(F.lit(name).alias(table_name_col), "*") for name, df in tables.items()
    )
