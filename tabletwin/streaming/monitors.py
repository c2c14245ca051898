"""Streaming monitors for referential integrity, foreign-key fanout and missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_join_key, as_text, nan_to_null
from tabletwin.model.incremental import (
    read_state_table,
    summarize_fanout,
    write_updated_histogram,
)
from tabletwin.operators.melting import melt
from tabletwin.runtime import union_all
from tabletwin.sources import files
from tabletwin.sources.store import TableStore
from tabletwin.streaming.sinks import UpsertTable, checkpointed_writer


def monitor_orphans(
    children: DataFrame,
    child_key: str,
    parents: DataFrame,
    parent_key: str,
    example_col: str,
    folder: str,
) -> UpsertTable:
    """Track foreign-key values that have no parent yet, with their ``orphan_rows`` and ``first_<example_col>``.

    Aggregating the union of both streams keeps one small state row per key; a stream-stream join would keep every row.
    """
    child_field = children.schema[child_key]
    parent_field = parents.schema[parent_key]
    key = quoted(child_key)
    keys_df = union_all(
        [
            children.selectExpr(
                f"{as_join_key(child_field, parent_field)} AS {key}",
                f"{quoted(example_col)} AS example",
                "false AS is_parent",
            ),
            parents.selectExpr(
                f"{as_join_key(parent_field, child_field)} AS {key}",
                "true AS is_parent",
            ),
        ]
    )
    key_stats = (
        keys_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.expr("count_if(NOT is_parent) AS orphan_rows"),
            F.min("example").alias(f"first_{example_col}"),
            F.expr("bool_or(is_parent) AS has_parent"),
        )
    )
    return UpsertTable(
        key_stats.filter("orphan_rows > 0"),
        folder,
        [child_key],
        present="NOT has_parent",
    )


class FanoutMonitor:
    """Incrementally maintains the exact mean, median and maximum row count per foreign-key value.

    The streaming state holds each key's count. Each micro-batch contains its input rows and their keys' updated
    counts, which gives the before and after counts needed to update the stored histogram without reading other keys.
    """

    def __init__(
        self, children: DataFrame, foreign_keys: Sequence[str], folder: str
    ) -> None:
        self._foreign_keys = foreign_keys
        self._path = files.join(folder, "summary")
        keys_df = melt(
            {"rows": children}, [("rows", key) for key in foreign_keys], value=as_text
        ).dropna()
        key_counts = keys_df.groupBy("subject", "value").agg(
            F.expr("count(*) AS after")
        )
        self.writer = (
            checkpointed_writer(union_all([keys_df, key_counts]), folder)
            .outputMode("update")
            .foreachBatch(self._move)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        store = TableStore(spark, self._path)
        if "summary" not in store.parts:
            return summarize_fanout(
                read_state_table(store, "sizes"), self._foreign_keys
            )
        return store.read("summary")

    def _move(self, batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, self._path)
        count_changes = batch_df.groupBy("subject", "value").agg(
            F.expr("max(after) - count_if(after IS NULL) AS before"),
            F.expr("max(after) AS after"),
        )
        # Write replayed batches too: Spark only commits the aggregation state when the batch's rows are consumed.
        histogram_part = write_updated_histogram(store, count_changes)
        if batch_id > store.notes.get("last_batch", -1):
            summary_part = store.write(
                "summary",
                summarize_fanout(
                    store.read_parts([histogram_part]), self._foreign_keys
                ),
            )
            store.commit(
                {"sizes": [histogram_part], "summary": [summary_part]},
                {"last_batch": batch_id},
            )


def monitor_daily_nulls(
    df: DataFrame,
    event_time_col: str,
    arrival_time_col: str,
    monitored_cols: Mapping[str, str],
    folder: str,
    late_hours: int = 24,
) -> UpsertTable:
    """Count rows, late rows and missing values for each monitored ``{name: column}``, per event ``day``.

    Nulls, NaNs and empty strings count as missing. A late row updates the counts for its event date.
    """
    event_time = quoted(event_time_col)
    arrival_time = quoted(arrival_time_col)
    conditions = {
        "row_count": "true",
        "late_rows": f"{arrival_time} - {event_time} > INTERVAL {late_hours} HOURS",
    }
    for name, column in monitored_cols.items():
        field = df.schema[column]
        value_expr = (
            f"nullif({quoted(column)}, '')"
            if isinstance(field.dataType, StringType)
            else nan_to_null(field)
        )
        conditions[name] = f"{value_expr} IS NULL"
    by_day = df.groupBy(F.expr(f"CAST({event_time} AS DATE) AS day"))
    daily_counts = by_day.agg(
        *(
            F.expr(f"count_if({condition})").alias(name)
            for name, condition in conditions.items()
        )
    )
    return UpsertTable(daily_counts, folder, ["day"])
