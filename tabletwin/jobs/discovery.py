"""Jobs that discover and validate primary and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabletwin.functions.values import get_column_role
from tabletwin.jobs.datasets import (
    DEAL_BATCH,
    TRADING_TABLES,
    MEASURES,
    RECON,
    RECON_LINKS,
    STAR_TABLES,
    STAR_KEYS,
    STAR_LINKS,
)
from tabletwin.operators import inclusion
from tabletwin.operators.ancestry import compute_ancestry
from tabletwin.operators.components import find_linked_groups
from tabletwin.operators.composite_keys import find_composite_inclusions
from tabletwin.operators.discovery import (
    Thresholds,
    discover_keys_and_inclusions,
    profile_dataset,
)
from tabletwin.operators.keys import find_key_candidates, enumerate_candidates
from tabletwin.operators.lags import lag_histogram
from tabletwin.operators.number_rules import discover_number_rules
from tabletwin.operators.order_rules import check_order_rules, candidate_order_rules
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.runtime import for_each, scratch_dir, create_local_df
from tabletwin.schema import compute_lineage
from tabletwin.sources.parquet import read_tables

SHORTLIST_RATIO = 0.85


def pk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single-column primary key candidates of each table."""
    candidates = find_key_candidates(
        read_tables(spark, data_dir, [*STAR_TABLES, "events", "conversations"]),
        max_size=1,
    )
    rows = [
        (key.table, *key.columns, rank, key.uniqueness)
        for rank, key in enumerate_candidates(candidates)
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, column_name string, candidate_no int, uniqueness double",
    )


def composite_pk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-column primary key candidates, including supersets of a single-column key."""
    candidates = find_key_candidates(
        read_tables(spark, data_dir, ["lineitem", "orders", "conversations"]),
        supersets="measure",
    )
    pairs = [key for key in candidates if len(key.columns) == 2]
    rows = [
        (key.table, *key.columns, rank, key.uniqueness)
        for rank, key in enumerate_candidates(pairs)
    ]
    schema = "table_name string, first_column string, second_column string, candidate_no int, uniqueness double"
    return create_local_df(spark, rows, schema)


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys of up to three columns that contain no smaller key."""
    tables = read_tables(spark, data_dir, ["lineitem", "events", "recon_matches"])
    candidates = find_key_candidates(tables, max_size=3, supersets="skip")
    rows = [
        (key.table, ",".join(key.columns), len(key.columns), key.uniqueness)
        for key in candidates
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, column_names string, key_size int, uniqueness double",
    )


def composite_fk_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-column foreign key candidates by per-column inclusion, then check inclusion of their value pairs."""
    tables = read_tables(
        spark, data_dir, ["recon_accounts", "recon_items", *TRADING_TABLES]
    )
    keys = [
        (key.table, key.columns)
        for key in find_key_candidates(tables)
        if len(key.columns) == 2
    ]
    rows = [
        (
            link.child_table,
            ",".join(link.child_key),
            link.parent_table,
            ",".join(link.parent_key),
        )
        + (*match, match.ratio, match.ratio >= inclusion.MIN_MATCH_RATIO)
        for link, match in find_composite_inclusions(tables, keys).items()
    ]
    return create_local_df(
        spark,
        rows,
        "child_table string, child_columns string, parent_table string, parent_columns string, child_pairs bigint, "
        "matched_pairs bigint, match_ratio double, is_link boolean",
    )


def time_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordering violations for each pair of datetime columns in a table, and flag pairs with none as rules."""
    tables = read_tables(spark, data_dir, [*RECON, *TRADING_TABLES])
    time_columns = {
        table: [f.name for f in df.schema if get_column_role(f.dataType) == "datetime"]
        for table, df in tables.items()
    }
    checks = check_order_rules(tables, candidate_order_rules(time_columns))
    return create_local_df(
        spark,
        [(*rule, *check, check.holds) for rule, check in checks.items()],
        "table_name string, earlier string, later string, both_rows bigint, broken_rows bigint, is_rule boolean",
    )


def parent_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the lag in days from exception to item, item to match, and batch to deal."""
    tables = read_tables(spark, data_dir, [*RECON, *TRADING_TABLES])
    time_columns = {
        table: [f.name for f in df.schema if get_column_role(f.dataType) == "datetime"]
        for table, df in tables.items()
    }
    return lag_histogram(tables, [*RECON_LINKS, DEAL_BATCH], time_columns)


def number_rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric columns that never exceed another column in the row, or equal the sum or product of two others."""
    checks = discover_number_rules(read_tables(spark, data_dir, MEASURES), MEASURES)
    rows = [
        (rule.table, rule.kind, rule.label, check.rows)
        for rule, check in checks.items()
    ]
    return create_local_df(
        spark, rows, "table_name string, kind string, rule string, checked_rows bigint"
    )


def deal_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's valid predecessor, depth and subtree size (including the deal itself)."""
    ancestry = compute_ancestry(
        read_tables(spark, data_dir, ["desk_deals"])["desk_deals"],
        "deal_id",
        "rolled_from",
    )
    return ancestry.toDF("deal_id", "rolled_from", "depth", "subtree_deals")


def inclusion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inclusion ratio of each private column against each key of the other tables."""
    return discover_keys_and_inclusions(read_tables(spark, data_dir, RECON))[
        1
    ].withColumnRenamed("child_key", "child_column")


def approx_inclusion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inclusion ratios between all integer columns, and shortlist pairs for the exact check."""
    tables = read_tables(spark, data_dir, [*STAR_TABLES, "events"])
    integer_columns = [
        (t, f.name)
        for t, df in tables.items()
        for f in df.schema
        if isinstance(f.dataType, IntegralType)
    ]
    return inclusion.approx_inclusion_ratios(tables, integer_columns).selectExpr(
        "child_table",
        "child_key AS child_column",
        "parent_table",
        "parent_key AS parent_column",
        "match_ratio AS ratio_estimate",
        f"match_ratio >= {SHORTLIST_RATIO}D AS shortlisted",
    )


def fk_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer all foreign key candidates in the star schema from value inclusion alone."""
    return inclusion.infer_links(
        discover_keys_and_inclusions(read_tables(spark, data_dir, STAR_TABLES))[1]
    )


def fk_best_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the star schema's foreign keys, dropping false positives caused by dense integer keys."""
    ratios = discover_keys_and_inclusions(read_tables(spark, data_dir, STAR_TABLES))[1]
    return inclusion.select_best_parents(ratios).drop(
        "child_distinct", "matched_distinct"
    )


def generation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's depth in its inferred foreign key graph, and flag cycles that would block training."""
    datasets = {"recon": RECON, "star": STAR_TABLES}

    def get_lineage_rows(dataset: str) -> list[tuple]:
        profile = profile_dataset(
            read_tables(spark, data_dir, datasets[dataset]),
            Thresholds(max_composite_key_size=1),
        )
        return [
            (dataset, *entry)
            for entry in compute_lineage(profile.tables, list(profile.links))
        ]

    rows = [
        row
        for dataset_rows in for_each(spark, datasets, get_lineage_rows).values()
        for row in dataset_rows
    ]
    schema = "dataset string, table_name string, parent_tables int, ancestors int, on_cycle boolean, depth int"
    return create_local_df(spark, rows, schema)


def linked_exception_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of exceptions that share matches. Splitting by component keeps every match intact."""
    exception_link, _, item_link = RECON_LINKS
    return find_linked_groups(
        read_tables(spark, data_dir, RECON[1:]), exception_link, item_link, "match_id"
    )


def inspect_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile the private tables, save the profile and list its columns, key candidates and foreign keys."""
    synthesis = Synthesis(
        spark,
        Settings(work_dir or scratch_dir(spark, "inspect")),
        read_tables(spark, data_dir, RECON),
    )
    synthesis.inspect()
    return synthesis.profile().findings(spark)


def setup_inferred_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the inferred primary and foreign keys, and return each column's saved role and masking flag."""
    synthesis = Synthesis(
        spark,
        Settings(work_dir or scratch_dir(spark, "setup")),
        read_tables(spark, data_dir, RECON),
    )
    synthesis.setup()
    return synthesis.describe_schema().drop("uniqueness", "match_ratio")


def setup_declared_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the star schema's user-declared primary and foreign keys, and report their uniqueness and match ratios."""
    primary_keys = STAR_KEYS | {"lineitem": ("l_orderkey", "l_linenumber")}
    settings = Settings(
        work_dir or scratch_dir(spark, "setup"),
        primary_keys=primary_keys,
        links=STAR_LINKS,
    )
    synthesis = Synthesis(spark, settings, read_tables(spark, data_dir, STAR_TABLES))
    synthesis.setup()
    schema_df = synthesis.describe_schema(measure_support=True).withColumnRenamed(
        "parents", "parent"
    )
    return schema_df.withColumn("parent", F.expr("nullif(parent, '')"))
