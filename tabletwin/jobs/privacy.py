"""Jobs for data masking, log redaction, source code scanning and privacy audits.

Masking jobs take the salt as an argument or from ``SYNTHETIC_DATA_SALT``, and fail if neither is set.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions import masks
from tabletwin.functions.values import as_text
from tabletwin.jobs.datasets import (
    DEAL_FIXING,
    TRADING_TABLES,
    DESK_KEY_COLUMNS,
    FIXING_BATCH,
    RECON,
)
from tabletwin.operators import masking, redaction, scanning
from tabletwin.operators.cleaning import empty_string_to_null
from tabletwin.operators.exposure import EXPOSURE_SCHEMA
from tabletwin.operators.masking import PrivacyRules, resolve_salt
from tabletwin.operators.melting import ColumnName, label_columns, melt
from tabletwin.operators.relationships import count_join_rows
from tabletwin.operators.skew import lookup
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.runtime import (
    run_concurrently,
    materialize,
    scratch_dir,
    create_local_df,
    spread,
)
from tabletwin.schema import Tables
from tabletwin.sources.parquet import read_table, read_tables
from tabletwin.sources.store import TableStore

logger = logging.getLogger(__name__)

OTHER_SALT_VARIABLE = "SYNTHETIC_DATA_OTHER_SALT"


def _read_distinct_values(
    spark: SparkSession, data_dir: str, columns: list[ColumnName]
) -> DataFrame:
    values = spread(
        melt(read_tables(spark, data_dir, dict(columns)), columns, original=as_text)
        .dropna()
        .distinct()
    )
    return values.selectExpr(
        *label_columns([(column,) for _, column in columns], "column_name"), "original"
    )


def _write_masked_tables(
    spark: SparkSession,
    tables: Tables,
    rules: PrivacyRules,
    salt: str | None,
    output_dir: str | None,
) -> Tables:
    store = TableStore(spark, output_dir or scratch_dir(spark, "masked"))
    store.replace(
        masking.mask_tables(
            {table: spread(df) for table, df in tables.items()}, rules, salt
        )
    )
    return store.read_all()


def mask_column(
    spark: SparkSession,
    data_dir: str,
    salt: str | None = None,
    other_salt: str | None = None,
) -> DataFrame:
    """Return each item's narrative with its masked values for two salts."""
    salt = resolve_salt(salt)
    other_salt = resolve_salt(other_salt, OTHER_SALT_VARIABLE)
    return spread(
        read_table(spark, data_dir, "recon_items").select("item_id", "narrative")
    ).select(
        "item_id",
        "narrative",
        masks.mask("narrative", salt).alias("masked"),
        masks.mask("narrative", other_salt).alias("masked_other"),
    )


def mask_column_compatible(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """Return account numbers and clients with masked values that match earlier releases."""
    values = _read_distinct_values(
        spark,
        data_dir,
        [("recon_accounts", "account_number"), ("recon_accounts", "client")],
    )
    return values.withColumn(
        "masked", masks.mask_compatible("original", resolve_salt(salt))
    )


def mask_keys_one_to_one(
    spark: SparkSession,
    data_dir: str,
    salt: str | None = None,
    other_salt: str | None = None,
) -> DataFrame:
    """Return dense order keys and item IDs with their collision-free masked values for two salts."""
    salt = resolve_salt(salt)
    other_salt = resolve_salt(other_salt, OTHER_SALT_VARIABLE)
    return _read_distinct_values(
        spark, data_dir, [("orders", "o_orderkey"), ("recon_items", "item_id")]
    ).withColumns(
        {
            "masked": masks.mask_one_to_one("original", salt),
            "masked_other": masks.mask_one_to_one("original", other_salt),
        }
    )


def mask_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Mask the private tables using the manually maintained rules and write the result.

    Returns each original value with its row count and its masked value in the output table. This mapping
    can reverse the masking and is never written to storage.
    """
    tables = read_tables(spark, data_dir, RECON)
    rules = PrivacyRules.from_table(
        read_table(spark, data_dir, "mask_rules"), DESK_KEY_COLUMNS
    )
    masked = _write_masked_tables(spark, tables, rules, salt, work_dir)
    return masking.build_mask_mapping(tables, masked, rules, salt)


def mask_time_keys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str | None = None,
    other_salt: str | None = None,
) -> DataFrame:
    """Write the trading tables with masked date and timestamp keys, and verify that join row counts are unchanged.

    Returns each original value with its masked values for two salts. This mapping can reverse the masking
    and is never written to storage.
    """
    salt = resolve_salt(salt)
    other_salt = resolve_salt(other_salt, OTHER_SALT_VARIABLE)
    keys = {
        "desk_batches": ("loaded_at",),
        "desk_fixings": ("fix_date", "loaded_at"),
        "desk_deals": ("priced_on",),
    }
    columns = [(table, column) for table in keys for column in keys[table]]
    links = [FIXING_BATCH, DEAL_FIXING]
    tables = read_tables(spark, data_dir, TRADING_TABLES)
    rules = PrivacyRules(keys, frozenset(name for _, name in columns))
    masked = _write_masked_tables(spark, tables, rules, salt, work_dir)
    before, after = run_concurrently(
        spark,
        lambda: count_join_rows(tables, links),
        lambda: count_join_rows(masked, links),
    )
    if before != after:
        raise RuntimeError(
            f"Masking changed the rows that the links join, from {before} to {after}"
        )
    return masking.build_time_key_mapping(tables, masked, columns, salt, other_salt)


def masked_join_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Compute item totals by line of business and exception type, joining on masked keys only.

    The totals match those for the original keys, showing that masking neither drops nor adds join matches.
    """
    rules = PrivacyRules(
        dict.fromkeys(RECON, DESK_KEY_COLUMNS), frozenset(DESK_KEY_COLUMNS)
    )
    masked = _write_masked_tables(
        spark, read_tables(spark, data_dir, RECON), rules, salt, work_dir
    )
    matched = (
        masked["recon_matches"].selectExpr("item_id", "true AS matched").distinct()
    )
    items = lookup(masked["recon_items"].select(*DESK_KEY_COLUMNS), matched, "item_id")
    item_counts = items.groupBy("account_number", "exception_id").agg(
        F.expr("count(*) AS items"), F.expr("count(matched) AS matched")
    )
    for table, key, group_column in [
        ("recon_accounts", "account_number", "line_of_business_code"),
        ("recon_exceptions", "exception_id", "exception_type"),
    ]:
        key_counts = (
            masked[table]
            .groupBy(key, group_column)
            .agg(F.count("*").alias(f"{key}_rows"))
        )
        item_counts = lookup(materialize(item_counts), key_counts, key, "inner")
    return item_counts.groupBy("line_of_business_code", "exception_type").agg(
        F.expr("sum(items * account_number_rows * exception_id_rows) AS joined_rows"),
        F.expr("count(DISTINCT account_number) AS accounts"),
        F.expr("count(DISTINCT exception_id) AS exceptions"),
        F.expr(
            "sum(matched * account_number_rows * exception_id_rows) AS matched_rows"
        ),
    )


def mask_collision_audit(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """Count key collisions under the basic mask. They are common for dense integers and rare for long identifiers."""
    keys = {
        "customer": "c_custkey",
        "orders": "o_orderkey",
        "recon_accounts": "account_number",
        "recon_items": "item_id",
    }
    return masking.audit_mask_collisions(
        read_tables(spark, data_dir, keys), list(keys.items()), salt
    )


def unmasked_identifier_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer privacy rules and report text columns that would still expose real identifying values in an export.

    Writes the report to the work directory, along with proposed rules that extend the inferred rules
    to mask these columns.
    """
    tables = {
        table: empty_string_to_null(df)
        for table, df in read_tables(spark, data_dir, RECON).items()
    }
    pipeline = Synthesis(
        spark, Settings(work_dir or scratch_dir(spark, "audit")), tables
    )
    pipeline.setup()
    return create_local_df(spark, pipeline.exposure(), EXPOSURE_SCHEMA)


def redact_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the values of all columns listed in the privacy rules from log messages."""
    logs, rules = read_tables(spark, data_dir, ["run_logs", "mask_rules"]).values()
    sensitive_columns = PrivacyRules.from_table(rules).sensitive_names
    return redaction.redact_messages(
        logs.select("log_id", "message"), "message", sensitive_columns
    )


def log_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find real key values that redaction misses because they appear in unstructured log text."""
    keys = list(zip(RECON, DESK_KEY_COLUMNS))
    tables = read_tables(spark, data_dir, ["run_logs", *dict(keys)])
    return redaction.find_log_leaks(
        tables["run_logs"], "log_id", "message", tables, keys
    )


def security_scan_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find risky lines in Python files under src/ and scripts/. Logs pass or fail; any finding fails the scan."""
    scripts = read_table(spark, data_dir, "job_scripts")
    path = scripts.script_path
    deployed = scripts.filter(
        (path.startswith("src/") | path.startswith("scripts/")) & path.endswith(".py")
    )
    result = scanning.run_security_check(deployed, "content")
    logger.log(
        logging.INFO if result.passed else logging.WARNING,
        "Security scan passed: %s",
        result.passed,
    )
    return result.findings.select(
        "script_id", "line_no", "rule", "script_path", "line_text"
    )
