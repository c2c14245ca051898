"""Streaming jobs that replay stored tables in batches, restarting the query after each batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabletwin.functions.masks import mask_one_to_one
from tabletwin.jobs.datasets import DESK_KEY_COLUMNS
from tabletwin.operators.cleaning import empty_string_to_null
from tabletwin.operators.masking import resolve_salt
from tabletwin.runtime import run_concurrently, for_each, materialize, scratch_dir
from tabletwin.sources import files
from tabletwin.sources.parquet import read_table
from tabletwin.sources.store import TableStore
from tabletwin.streaming import monitors, privacy, staging
from tabletwin.streaming.replay import (
    LandingReplaySource,
    TableReplaySource,
    replay,
    create_replay_session,
)
from tabletwin.streaming.sinks import BatchTable

MATCH_COLUMNS = "match_id string, item_id string, match_type string, matched_date date"


def _create_feeds(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]]
) -> list[TableReplaySource]:
    tables = for_each(
        spark,
        columns,
        lambda table: read_table(spark, data_dir, table).select(*columns[table]),
    )
    session = create_replay_session(*tables.values())
    feeds = for_each(
        spark,
        tables,
        lambda table: TableReplaySource(
            session, tables[table], scratch_dir(spark, "feed")
        ),
    )
    return list(feeds.values())


def _create_feed(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> TableReplaySource:
    return _create_feeds(spark, data_dir, {table: columns or ["*"]})[0]


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest match CSV files as they arrive in the landing directory and return the staging table."""
    landing_dir = scratch_dir(spark, "landing")
    feed = LandingReplaySource(
        read_table(spark, data_dir, "csv_files").filter("file_name = 'matches.csv'"),
        landing_dir,
    )
    input_path = files.join(landing_dir, "matches.csv")
    schema = StructType.fromDDL(MATCH_COLUMNS)
    matches = staging.CsvStagingStream(
        spark, input_path, schema, scratch_dir(spark, "stream")
    )
    replay(matches.writer, feed)
    return matches.staged(spark)


def stream_upsert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each item by ``received_at``, breaking ties by the larger amount."""
    feed = _create_feed(spark, data_dir, "recon_items")
    items = staging.keep_latest_per_key(
        feed.stream, "item_id", ["received_at", "amount"], scratch_dir(spark, "stream")
    )
    replay(items.writer, feed)
    return items.read(spark).select(
        "item_id",
        "received_at",
        "amount",
        "exception_id",
        "account_number",
        "deliveries",
    )


def stream_mask_items(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """Mask the keys of incoming items and check them against accounts that were masked in batch."""
    salt, keys = resolve_salt(salt), ["item_id", "account_number"]
    mask_exprs = {f"masked_{key}": mask_one_to_one(key, salt) for key in keys}
    accounts = read_table(spark, data_dir, "recon_accounts")
    accounts = accounts.select(
        mask_one_to_one("account_number", salt).alias("account_number")
    )
    store = TableStore(spark, scratch_dir(spark, "masked"))
    feed, _ = run_concurrently(
        spark,
        lambda: _create_feed(spark, data_dir, "recon_items", *keys),
        lambda: store.replace({"accounts": accounts.distinct()}),
    )

    def mask_and_check_batch(batch: DataFrame) -> DataFrame:
        masked = materialize(batch.withColumns(mask_exprs))
        return privacy.with_parent_exists_flag(
            masked, "masked_account_number", store.read("accounts"), "account_known"
        )

    items = BatchTable(
        empty_string_to_null(feed.stream),
        scratch_dir(spark, "stream"),
        mask_and_check_batch,
    )
    replay(items.writer, feed)
    return items.read(spark)


def stream_redact_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated log messages with key and client values redacted."""
    feed = _create_feed(
        spark, data_dir, "run_logs", "log_id", "logged_at", "severity", "message"
    )
    sensitive_columns = [*DESK_KEY_COLUMNS, "client"]
    log = privacy.build_redacted_log(
        feed.stream,
        "log_id",
        "message",
        sensitive_columns,
        scratch_dir(spark, "stream"),
    )
    replay(log.writer, feed)
    return log.read(spark)


def stream_scan_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of risky lines per rule as source files arrive."""
    feed = _create_feed(spark, data_dir, "job_scripts", "script_id", "content")
    counts = privacy.monitor_risky_scripts(
        feed.stream, "content", "script_id", scratch_dir(spark, "stream")
    )
    replay(counts.writer, feed)
    return counts.read(spark)


def stream_orphan_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered matches whose parent item never arrives. Records from both streams may arrive in any order."""
    matches, items = _create_feeds(
        spark,
        data_dir,
        {"copy_matches": ["item_id", "match_id"], "copy_items": ["item_id"]},
    )
    work_dir = scratch_dir(spark, "stream")
    orphans = monitors.monitor_orphans(
        matches.stream, "item_id", items.stream, "item_id", "match_id", work_dir
    )
    replay(orphans.writer, matches, items)
    return orphans.read(spark).drop("has_parent")


def stream_fanout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain summary statistics of item counts per account and per exception as items arrive."""
    foreign_keys = ["account_number", "exception_id"]
    feed = _create_feed(spark, data_dir, "recon_items", *foreign_keys)
    fanout = monitors.FanoutMonitor(
        feed.stream, foreign_keys, scratch_dir(spark, "stream")
    )
    replay(fanout.writer, feed)
    return fanout.read(spark)


def stream_daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and incomplete items per booking day. Drift in these counts means the model needs refitting."""
    metrics = {
        "missing_exception": "exception_id",
        "missing_account": "account_number",
        "missing_type": "item_type",
        "missing_amount": "amount",
    }
    feed = _create_feed(
        spark, data_dir, "recon_items", "booked_at", "received_at", *metrics.values()
    )
    profile = monitors.monitor_daily_nulls(
        feed.stream, "booked_at", "received_at", metrics, scratch_dir(spark, "stream")
    )
    replay(profile.writer, feed)
    return profile.read(spark).withColumnRenamed("day", "booking_day")
