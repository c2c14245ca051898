"""Skew-tolerant operators for exploding counts into rows and range-joining rows to intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.operators.ordering import running_totals
from tabletwin.runtime import estimate_num_partitions

CHUNK_ROWS = 4_096
MAX_INTERVALS_PER_BLOCK = 64
MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64


def explode_intervals(
    parents: DataFrame, start: str, size: str, number: str, total: int
) -> DataFrame:
    """Explode each parent into one row per ``number`` from ``start`` to ``start + size - 1``.

    The intervals are contiguous and span ``total`` numbers. They are split into chunks and repartitioned before
    exploding to avoid skew, so even a parent with a third of all children is distributed across all tasks.
    """
    num_partitions = estimate_num_partitions(parents.sparkSession, total)
    chunk_size = max(CHUNK_ROWS, total // (16 * num_partitions))
    end_sql = f"({start} + {size} - 1)"
    chunks_sql = f"sequence({start} DIV {chunk_size}, {end_sql} DIV {chunk_size})"
    numbers_sql = f"sequence(greatest({start}, _chunk * {chunk_size}), least({end_sql}, (_chunk + 1) * {chunk_size} - 1))"
    return (
        parents.selectExpr(
            "*", f"explode(IF({size} > 0, {chunks_sql}, NULL)) AS _chunk"
        )
        .repartitionById(
            num_partitions, F.expr(f"CAST(_chunk % {num_partitions} AS INT)")
        )
        .selectExpr("* EXCEPT (_chunk)", f"explode({numbers_sql}) AS {number}")
    )


def generate_child_rows(parents: DataFrame, key: str, count: str) -> DataFrame:
    """Expand unique parents into ``count`` child rows each.

    ``child_no`` is 1-based within each parent. ``child_id`` is 1-based across all children, in key order.
    """
    sizes = parents.selectExpr(
        f"{quoted(key)} AS parent", f"CAST({quoted(count)} AS BIGINT) AS size"
    )
    offsets = running_totals(sizes.filter("size > 0"), ["parent"], ["size"])
    total = offsets.agg(F.sum("size")).first()[0] or 0
    return explode_intervals(offsets, "size_before", "size", "slot", total).selectExpr(
        f"parent AS {quoted(key)}",
        "slot - size_before + 1 AS child_no",
        "slot + 1 AS child_id",
    )


def fits_broadcast(count: int, row_bytes: int | None) -> bool:
    """Return whether :func:`join_intervals` would broadcast ``count`` intervals of ``row_bytes`` bytes each."""
    return (
        row_bytes is not None
        and 2 * count * (row_bytes + ROW_OVERHEAD_BYTES) <= MAX_BROADCAST_BYTES
    )


def join_intervals(
    rows: DataFrame,
    point: str,
    intervals: DataFrame,
    start: str,
    size: str,
    *,
    total: int,
    count: int,
    row_bytes: int | None = None,
) -> DataFrame:
    """Give each row the other columns of the interval that holds its ``ticket``, or nulls if none does.

    At most ``count`` intervals lie side by side and cover 0 to ``total - 1``. The range condition rides on an
    equi-join of equal blocks of tickets, so evenly spread tickets join evenly even when one interval is huge.
    The blocks are broadcast only if ``row_bytes``, the known size of an interval's row, proves them small.
    """
    block_size = max(1, -(-total // max(1, count)))
    can_broadcast = fits_broadcast(count, row_bytes)
    if not can_broadcast:
        block_size = min(block_size, MAX_INTERVALS_PER_BLOCK)
    first_block = f"{start} DIV {block_size}"
    last_block = f"({start} + {size} - 1) DIV {block_size}"
    if can_broadcast:
        blocks = intervals.selectExpr(
            "*",
            f"explode(IF({size} > 0, sequence({first_block}, {last_block}), NULL)) AS _block",
        )
        blocks = F.broadcast(blocks)
    else:
        block_ranges = intervals.selectExpr(
            "*",
            f"{first_block} AS _from",
            f"IF({size} > 0, {last_block} - {first_block} + 1, 0) AS _blocks",
        )
        # Hint a sort-merge join: the planner ignores row growth from explode and might otherwise broadcast.
        blocks = (
            explode_intervals(
                block_ranges, "_from", "_blocks", "_block", total // block_size
            )
            .drop("_from", "_blocks")
            .hint("merge")
        )
    join_condition = f"{point} DIV {block_size} = _block AND {point} >= {start} AND {point} < {start} + {size}"
    return rows.join(blocks, F.expr(join_condition), "left").drop(start, size, "_block")
