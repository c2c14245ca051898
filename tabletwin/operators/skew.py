"""Skew-aware joins and aggregations for data with hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.runtime import broadcast_if_small, input_bytes

HOT_KEY_ROWS_SETTING = "spark.tabletwin.hotKeyRows"
HOT_KEY_ROWS = 100_000
SMALL_ROW_BYTES = 64
MAX_HOT_KEYS = 1_000
MAX_TRACKED_KEYS = 8_192
MAX_BROADCAST_PARTNERS = 100_000


def find_hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    """Return the hashes of hot keys, detected in a single pass with a frequent-items sketch.

    Keys outside the top ``MAX_HOT_KEYS`` are too infrequent to skew a shuffle. Inputs of a few megabytes are
    skipped because they don't justify the extra pass.
    """
    threshold = int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    if input_bytes(rows) < threshold * SMALL_ROW_BYTES:
        return []
    top_k_expr = (
        f"approx_top_k(xxhash64({quoted(key)}), {MAX_HOT_KEYS}, {MAX_TRACKED_KEYS})"
    )
    return rows.selectExpr(
        f"filter({top_k_expr}, entry -> entry.count >= {threshold}).item"
    ).first()[0]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` aggregated by ``key``, which must have the same type on both sides.

    Hot keys use a broadcast join to avoid shuffling their rows; all other keys use a regular join. Adaptive query
    execution (AQE) can't handle this skew itself when the table is an aggregate. ``rows`` is read more than once,
    so it should be a plain scan or materialized. Pass ``keys`` to detect hot keys from a cheaper source of the same
    key values. Joins on a struct key are null-safe.
    """
    hot_hashes = find_hot_key_hashes(rows if keys is None else keys, key)
    if not hot_hashes:
        return rows.join(table, key, how)
    is_hot = _key_hash_in(key, hot_hashes)
    # If there are too many lookup rows to broadcast, they become a plain table so AQE can split skewed partitions.
    hot_lookup_df = broadcast_if_small(table.filter(is_hot), MAX_BROADCAST_PARTNERS)
    return (
        rows.filter(is_hot)
        .join(hot_lookup_df, key, how)
        .unionByName(rows.filter(~is_hot).join(table, key, how))
    )


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a high-cardinality ``key`` when the buffer for ``aggregates`` is larger than an input row.

    Partial aggregation would only widen the shuffled rows in that case, so it is used for hot keys only. ``rows`` is
    read more than once, so it should be a plain scan or materialized.
    """
    hot_hashes = find_hot_key_hashes(rows, key)
    if not hot_hashes:
        return rows.repartition(key).groupBy(key).agg(*aggregates)
    regular_df = rows.filter(~_key_hash_in(key, hot_hashes)).repartition(key)
    hot_df = rows.filter(_key_hash_in(key, hot_hashes))
    return (
        regular_df.groupBy(key)
        .agg(*aggregates)
        .unionByName(hot_df.groupBy(key).agg(*aggregates))
    )


def _key_hash_in(key: str, hashes: list[int]) -> Column:
    return F.expr(
        f"xxhash64({quoted(key)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )
