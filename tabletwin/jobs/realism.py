"""Generation jobs that preserve what a copula alone cannot: categorical dependencies, rules, free text and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.jobs.datasets import (
    TRADING_TABLES,
    TRADING_KEYS,
    RECON,
    RECON_KEYS,
    RECON_LINKS,
    read_columns,
    union_tables,
    save_and_reload,
)
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.model.groupings import GroupingModel, fit_groupings
from tabletwin.operators.number_rules import check_number_rules
from tabletwin.operators.order_rules import check_order_rules
from tabletwin.runtime import scratch_dir
from tabletwin.schema import RelationalSchema, Tables
from tabletwin.sources import files
from tabletwin.sources.csv_export import export_tables, read_csv_folder
from tabletwin.sources.parquet import read_tables
from tabletwin.sources.store import TableStore

DEPENDENT_COLUMNS = {
    "recon_accounts": [
        "source_application",
        "line_of_business_name",
        "line_of_business_code",
        "credit_limit",
    ],
    "recon_exceptions": ["exception_type", "escalated", "exposure"],
    "desk_deals": ["deal_type", "notional", "premium"],
}
KEYS_AND_TIMES = {
    "recon_items": ["item_id", "booked_at", "received_at"],
    "desk_deals": ["deal_id", "traded_on", "priced_on", "settled_on"],
}
TIMELINE_COLUMNS = {
    "recon_exceptions": ["exception_id", "created_date"],
    "recon_items": ["item_id", "exception_id", "booked_at", "received_at"],
    "recon_matches": ["item_id", "match_type", "matched_date"],
}


def generate_dependent_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scale: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Generate accounts, exceptions and deals, preserving per-category distributions of numbers, codes and nulls."""
    tables = read_columns(spark, data_dir, DEPENDENT_COLUMNS)
    model = fit_dataset(
        tables,
        RelationalSchema.declare(tables),
        refinements=Refinements(dependencies=True),
    )
    return union_tables(generate(save_and_reload(model, work_dir), scale, seed))


def dependency_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe value and null dependencies between columns of the private tables, for review before synthesis."""
    tables = read_tables(spark, data_dir, [*RECON, *TRADING_TABLES])
    schema = RelationalSchema.declare(tables, RECON_KEYS | TRADING_KEYS)
    return fit_dataset(
        tables, schema, refinements=Refinements(dependencies=True)
    ).describe_dependencies()


def generate_ordered_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Export synthetic items and deals, preserving time gaps and every time ordering that holds in the source data."""
    output_dir = work_dir or scratch_dir(spark, "ordered")
    tables = read_columns(spark, data_dir, KEYS_AND_TIMES)
    schema = RelationalSchema.declare(
        tables, {table: columns[:1] for table, columns in KEYS_AND_TIMES.items()}
    )
    refinements = Refinements(dependencies=True, order_rules=True)
    model = save_and_reload(
        fit_dataset(tables, schema, refinements=refinements), output_dir
    )
    export_tables(
        generate(model, seed=seed), files.join(output_dir, "synthetic"), force=True
    )
    exported = read_csv_folder(spark, files.join(output_dir, "synthetic"))
    if violations := [
        rule.label
        for rule, check in check_order_rules(exported, model.order_rules).items()
        if check.broken
    ]:
        raise RuntimeError(f"The export breaks {', '.join(violations)}")
    projections = {
        table: (f"string({key}) AS row_key", *times)
        for table, (key, *times) in KEYS_AND_TIMES.items()
    }
    return union_tables(
        {
            table: exported[table].selectExpr(*columns)
            for table, columns in projections.items()
        }
    )


def generate_case_timelines(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scale: float = 1,
    seed: int = 42,
) -> DataFrame:
    """Generate exceptions, items and matches that occur in sequence within days, as in the source data."""
    tables = read_columns(spark, data_dir, TIMELINE_COLUMNS)
    links = [link for link in RECON_LINKS if link.parent_table in tables]
    schema = RelationalSchema.declare(
        tables, {table: RECON_KEYS[table] for table in tables}, links
    )
    model = fit_dataset(
        tables, schema, refinements=Refinements(order_rules=True, parent_lags=True)
    )
    return union_tables(generate(save_and_reload(model, work_dir), scale, seed))


def export_with_number_rules(
    tables: Tables, schema: RelationalSchema, output_dir: str, seed: int = 42
) -> Tables:
    """Export synthetic data that satisfies the source's numeric rules and read it back. Raises on any violation."""
    model = save_and_reload(
        fit_dataset(tables, schema, refinements=Refinements(number_rules=True)),
        output_dir,
    )
    export_tables(
        generate(model, seed=seed), files.join(output_dir, "synthetic"), force=True
    )
    exported = read_csv_folder(
        model.dictionary.sparkSession, files.join(output_dir, "synthetic")
    )
    checks = check_number_rules(exported, model.number_rules)
    if violations := [
        f"{rule.table}: {rule.label}" for rule, check in checks.items() if check.broken
    ]:
        raise RuntimeError(f"The export breaks {', '.join(violations)}")
    return exported


def generate_free_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write synthetic items whose narratives exclude words, bigrams and full texts found in under five source items."""
    output_dir = work_dir or scratch_dir(spark, "narratives")
    tables = read_columns(spark, data_dir, {"recon_items": ["item_id", "narrative"]})
    schema = RelationalSchema.declare(tables, {"recon_items": ["item_id"]})
    model = fit_dataset(
        tables,
        schema,
        refinements=Refinements(free_text={"recon_items": ["narrative"]}),
    )
    store = TableStore(spark, files.join(output_dir, "synthetic"))
    store.replace(generate(save_and_reload(model, output_dir), seed=seed, real=tables))
    return store.read("recon_items")


def generate_match_groups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate exceptions and items in complete match groups, preserving group sizes, types and exceptions per group.

    Items are deduplicated by taking the minimum of each column. Items without an exception are excluded.
    """
    columns = {
        "recon_items": ["item_id", "exception_id"],
        "recon_matches": ["item_id", "match_id", "match_type"],
    }
    items, matches = read_columns(spark, data_dir, columns).values()

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("item_id").agg(
            *(F.min(column).alias(column) for column in df.columns[1:])
        )

    members = (
        deduplicate(items)
        .filter("exception_id IS NOT NULL")
        .join(deduplicate(matches), "item_id", "left")
    )
    source_ids = items.union(matches.drop("match_type")).selectExpr("explode(array(*))")
    model_dir = files.join(work_dir or scratch_dir(spark, "groups"), "model")
    fit_groupings(
        members, "item_id", "exception_id", "match_id", "match_type", source_ids
    ).save(model_dir)
    return GroupingModel.load(spark, model_dir).generate(seed=seed)
