"""Sampling jobs for individual tables and relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletwin.functions.draws import RandomDraws
from tabletwin.jobs.datasets import (
    RECON_KEYS,
    RECON_LINKS,
    STAR_TABLES,
    STAR_KEYS,
    STAR_LINKS,
    union_tables,
)
from tabletwin.jobs.training import ITEM_MEASURES
from tabletwin.model.dataset import fit_dataset
from tabletwin.model.families import (
    NumberedRows,
    assign_parents,
    fit_fanout_distributions,
)
from tabletwin.model.generation import generate, sample_like
from tabletwin.runtime import range_df, scratch_dir
from tabletwin.schema import Link, RelationalSchema
from tabletwin.sources.parquet import read_table, read_tables
from tabletwin.sources.store import TableStore


def sample_table(
    spark: SparkSession, data_dir: str, scale: float = 0.5, seed: int = 42
) -> DataFrame:
    """Generate items that preserve the distributions, null rates and correlations of the source measures."""
    items = read_table(spark, data_dir, "recon_items").select("item_id", *ITEM_MEASURES)
    return sample_like(items, "item_id", scale, seed)


def sample_paired_categories(
    spark: SparkSession, data_dir: str, scale: float = 3, seed: int = 42
) -> DataFrame:
    """Generate accounts that use only observed line-of-business name/code pairs and preserve client skew."""
    pair = ["line_of_business_name", "line_of_business_code"]
    accounts = read_table(spark, data_dir, "recon_accounts").select(
        "account_number", *pair, "client", "credit_limit"
    )
    return sample_like(accounts, "account_number", scale, seed, tied_columns=[pair])


def sample_child_counts(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample an item count for each delivered exception from the source fanout distribution."""
    link = Link("recon_items", "exception_id", "copy_exceptions", "exception_id")
    tables = read_tables(spark, data_dir, [link.child_table, link.parent_table])
    fanouts, histogram = fit_fanout_distributions(tables, [link])
    parents = tables[link.parent_table].select("exception_id").distinct()
    child_counts = fanouts[link].draw_sizes(
        parents, histogram, RandomDraws(seed, link.label, "exception_id")
    )
    return child_counts.withColumnRenamed("_size", "child_count")


def assign_second_parent(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Randomly assign synthetic items to synthetic accounts, matching the source fanout distribution exactly."""
    link = RECON_LINKS[1]
    fanout = fit_fanout_distributions(
        read_tables(spark, data_dir, [link.child_table, link.parent_table]), [link]
    )[0][link]
    n_children = fanout.linked_rows
    n_parents = fanout.parent_keys

    def create_ids(count: int, id_column: str) -> NumberedRows:
        return NumberedRows(
            range_df(spark, count, "_row").selectExpr(
                "_row", f"_row + 1 AS {id_column}"
            ),
            count,
        )

    draws = RandomDraws(seed, link.label, "_row")
    parents = NumberedRows(
        fanout.allot(
            create_ids(n_parents, "parent_id").shuffled(draws, "_rank"), n_children
        ),
        n_parents,
    )
    assigned = assign_parents(
        create_ids(n_children, "child_id"), parents, n_children, draws, row_bytes=8
    )
    return assigned.select("child_id", "parent_id")


def generate_shared_key_child(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate at most one match per delivered item, preserving the source match rate."""
    source = read_tables(
        spark, data_dir, ["recon_items", "recon_matches", "copy_items"]
    )
    tables = {
        "items": source["recon_items"].select("item_id"),
        "matches": source["recon_matches"].drop("match_id"),
    }
    link = Link("matches", "item_id", "items", "item_id")
    schema = RelationalSchema.declare(tables, {"matches": ["item_id"]}, [link])
    return generate(
        fit_dataset(tables, schema), seed=seed, existing={"items": source["copy_items"]}
    )["matches"]


def generate_composite_key_child(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate line items numbered from 1 within each order, so order key and line number form a composite key."""
    source = read_tables(spark, data_dir, ["orders", "lineitem"])
    key = ["l_orderkey", "l_linenumber"]
    tables = {
        "orders": source["orders"].select("o_orderkey"),
        "lineitem": source["lineitem"].select(
            *key, "l_quantity", "l_extendedprice", "l_returnflag", "l_shipdate"
        ),
    }
    model = fit_dataset(
        tables,
        RelationalSchema.declare(tables, {"lineitem": key}, STAR_LINKS[:1]),
        "independent",
    )
    line_items = generate(model, seed=seed, existing={"orders": tables["orders"]})[
        "lineitem"
    ]
    return line_items.withColumn("l_linenumber", line_items.l_linenumber.cast("int"))


def generate_inherited_columns(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate accounts and items, preserving how often items share their account's sub-account and source columns."""
    link = RECON_LINKS[1]
    inherited = [
        "sub_account_number",
        "source_application",
        "source_application_instance",
    ]
    accounts, items = read_tables(
        spark, data_dir, [link.parent_table, link.child_table]
    ).values()
    tables = {
        link.parent_table: accounts.select("account_number", *inherited),
        link.child_table: items.select("account_number", "item_id", *inherited),
    }
    schema = RelationalSchema.declare(
        tables, {table: RECON_KEYS[table] for table in tables}, [link]
    )
    model = fit_dataset(tables, schema, inherited_columns={link.child: inherited})
    parent_key_counts = {link.parent_table: model.families[link].parent_keys}
    synthetic = generate(
        model, seed=seed, root_rows=parent_key_counts, orphans_as_null=True
    )
    return union_tables(synthetic).select(
        "table_name", "account_number", "item_id", *inherited
    )


def generate_star_schema(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scale: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Write a scaled-up star schema from per-table models, preserving referential integrity, and return all rows."""
    tables = read_tables(spark, data_dir, STAR_TABLES)
    model = fit_dataset(
        tables, RelationalSchema.declare(tables, STAR_KEYS, STAR_LINKS), "independent"
    )
    store = TableStore(spark, work_dir or scratch_dir(spark, "star"))
    store.replace(generate(model, scale, seed))
    return union_tables({table: store.read(table) for table in STAR_TABLES})
