"""Generate a rule-based reconciliation dataset of any size for demos and load tests."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.operators.expansion import join_intervals
from tabletwin.operators.ordering import (
    rank_by_share,
    running_totals,
    running_totals_by_share,
)
from tabletwin.runtime import run_concurrently, materialize, range_df
from tabletwin.schema import Tables
from tabletwin.sources.csv_export import validate_target_paths, export_tables

logger = logging.getLogger(__name__)

DEMO_TABLES = ("accounts", "exceptions", "items", "matched_items")
INHERITED_FROM_ACCOUNT = (
    "account_number",
    "sub_account_number",
    "source_application",
    "source_application_instance",
)

# Allowed values and ranges for the demo dataset.
SUB_ACCOUNTS = ("01", "02", "03")
APPLICATIONS = ("LEDGER_SYS", "STATEMENT_SYS")
INSTANCES = ("INST1", "INST2", "INST3")
LINES_OF_BUSINESS = {
    "Equities": "EQ",
    "FixedIncome": "FI",
    "Derivatives": "DER",
    "FX": "FX",
}
EXCEPTION_TYPES = ("BREAK", "WARNING")
EXCEPTION_STATUSES = ("OPEN", "CLOSED")
ITEM_TYPES = ("Ledger", "Statement", None)
MATCH_TYPES = ("AUTO", "MANUAL")
PERIOD = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
ITEMS_PER_EXCEPTION = (2, 6)
ITEMS_PER_MATCH = (2, 4)


def _padded_code_sql(prefix: str, number_expr: str, min_digits: int) -> str:
    """Build a SQL expression for ``prefix`` followed by a number zero-padded to ``min_digits``, never truncated."""
    return f"'{prefix}' || lpad({number_expr}, greatest({min_digits}, length({number_expr})), '0')"


def demo_accounts(spark: SparkSession, num_rows: int, seed: int = 42) -> DataFrame:
    """Generate accounts with random fixed-format numbers (duplicates possible) and matching business names and codes."""
    draw = RandomDraws(seed, "accounts", "n")
    letters = ", ".join(
        f"char({draw.integer(f'letter {position}', ord('A'), ord('Z'))})"
        for position in range(4)
    )
    return range_df(spark, num_rows, "n").selectExpr(
        f"concat({letters}, {_padded_code_sql('-', draw.integer('digits', 0, 99_999), 5)}) AS account_number",
        f"{draw.choice('sub account', SUB_ACCOUNTS)} AS sub_account_number",
        f"{draw.choice('application', APPLICATIONS)} AS source_application",
        f"{draw.choice('instance', INSTANCES)} AS source_application_instance",
        f"{draw.choice('line', list(LINES_OF_BUSINESS))} AS line_of_business_name",
        f"{draw.choice('line', list(LINES_OF_BUSINESS.values()))} AS line_of_business_code",
        f"{_padded_code_sql('CLIENT-', draw.integer('client', 1, 99), 2)} AS client",
        f"IF({draw.uniform('parallel')} < 0.2, 'Y', NULL) AS prod_parallel_flag",
    )


def demo_exceptions(spark: SparkSession, num_rows: int, seed: int = 42) -> DataFrame:
    """Generate exceptions with sequential IDs starting at 1 and a random type, status and creation date."""
    draw = RandomDraws(seed, "exceptions", "n")
    return range_df(spark, num_rows, "n").selectExpr(
        f"{_padded_code_sql('EXC-', 'n + 1', 4)} AS exception_id",
        f"{draw.choice('type', EXCEPTION_TYPES)} AS exception_type",
        f"{draw.choice('status', EXCEPTION_STATUSES)} AS exception_status",
        f"{draw.day('created', *PERIOD)} AS created_date",
    )


def demo_items(
    exceptions: DataFrame,
    accounts: DataFrame,
    seed: int = 42,
    shorter_ids_first: bool = False,
) -> DataFrame:
    """Generate two to six items per unique exception, each inheriting four columns from a random account row.

    Items are numbered consecutively in code-point order of ``exception_id``. ``shorter_ids_first`` sorts
    'EXC-9999' before 'EXC-10000'.
    """
    item_count = RandomDraws(seed, "exception", "exception_id").integer(
        "items", *ITEMS_PER_EXCEPTION
    )
    sort_keys = (
        [F.length("exception_id"), "exception_id"]
        if shorter_ids_first
        else ["exception_id"]
    )
    account_counts = accounts.groupBy(*INHERITED_FROM_ACCOUNT).agg(
        F.expr("count(*) AS copies")
    )
    item_ranges, account_ranges, num_accounts = run_concurrently(
        exceptions.sparkSession,
        lambda: running_totals(
            exceptions.selectExpr("exception_id", f"{item_count} AS items"),
            sort_keys,
            ["items"],
        ),
        lambda: running_totals(account_counts, INHERITED_FROM_ACCOUNT, ["copies"]),
        accounts.count,
    )
    draw = RandomDraws(seed, "items", "n")
    items = item_ranges.selectExpr(
        "exception_id", "explode(sequence(items_before + 1, items_before + items)) AS n"
    )
    items = items.withColumn(
        "ticket", F.expr(draw.integer("account", 0, max(0, num_accounts - 1)))
    )
    items = join_intervals(
        items,
        "ticket",
        account_ranges,
        "copies_before",
        "copies",
        total=num_accounts,
        count=num_accounts,
    )
    executive_reason = _padded_code_sql(
        "ER", draw.integer("executive reason", 1, 10), 2
    )
    return items.selectExpr(
        f"{_padded_code_sql('ITM-', 'n', 4)} AS item_id",
        "exception_id",
        *INHERITED_FROM_ACCOUNT,
        f"{draw.choice('type', ITEM_TYPES)} AS item_type",
        f"{_padded_code_sql('R', draw.integer('reason', 1, 15), 2)} AS reason_code",
        f"IF({draw.uniform('escalation')} < 0.6, {executive_reason}, NULL) AS executive_reason_code",
    )


def demo_matched_items(items: DataFrame, seed: int = 42) -> DataFrame:
    """Randomly assign the distinct items to numbered match groups of two to four.

    A single leftover item is added to the previous group, which may then contain five.
    """
    item_ids = materialize(items.select("item_id").distinct())
    num_items = item_ids.count()
    draw = RandomDraws(seed, "matches", "item_id")
    shuffled = rank_by_share(
        item_ids, draw.uniform("place"), "item_id", num_items, "place"
    )

    max_groups = max(1, num_items // min(ITEMS_PER_MATCH))
    size_expr = RandomDraws(seed, "groups", "n").integer("size", *ITEMS_PER_MATCH)
    group_sizes = range_df(items.sparkSession, max_groups, "n").selectExpr(
        "n", f"{size_expr} AS size"
    )
    groups = (
        running_totals_by_share(
            group_sizes, f"n / {max_groups}", "n", "size", max_groups
        )
        .filter(f"n = 0 OR size_before + 1 < {num_items}")
        .selectExpr(
            "n",
            "size_before",
            f"IF(size_before + size + 1 = {num_items}, size + 1, size) AS size",
        )
    )
    matched = join_intervals(
        shuffled,
        "place",
        groups,
        "size_before",
        "size",
        total=num_items,
        count=max_groups,
        row_bytes=8,
    )
    return matched.selectExpr(
        f"{_padded_code_sql('MATCH-', 'n + 1', 4)} AS match_id",
        "item_id",
        f"{draw.choice('type', MATCH_TYPES)} AS match_type",
        f"{draw.day('matched', *PERIOD)} AS matched_date",
    )


def demo_dataset(
    spark: SparkSession, accounts: int = 1_000, exceptions: int = 1_000, seed: int = 42
) -> Tables:
    """Generate all four demo tables with consistent foreign keys."""
    accounts_df = demo_accounts(spark, accounts, seed)
    exceptions_df = demo_exceptions(spark, exceptions, seed)
    items_df = materialize(
        demo_items(exceptions_df, accounts_df, seed, shorter_ids_first=True)
    )
    return dict(
        zip(
            DEMO_TABLES,
            [accounts_df, exceptions_df, items_df, demo_matched_items(items_df, seed)],
        )
    )


def write_demo_dataset(
    spark: SparkSession,
    folder: str,
    accounts: int = 1_000,
    exceptions: int = 1_000,
    seed: int = 42,
    force: bool = False,
) -> dict[str, int]:
    """Write the demo tables as CSV and return their row counts. Overwrite existing tables only if ``force`` is set."""
    validate_target_paths(spark, folder, DEMO_TABLES, force)
    tables = demo_dataset(spark, accounts, exceptions, seed)
    _, num_items = run_concurrently(
        spark, lambda: export_tables(tables, folder, force), tables["items"].count
    )
    row_counts = dict(zip(DEMO_TABLES, [accounts, exceptions, num_items, num_items]))
    logger.info("Wrote demo tables to %s: %s", folder, row_counts)
    return row_counts
