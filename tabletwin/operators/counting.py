"""Count the distinct value tuples of many column sets at once."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import explode_records
from tabletwin.functions.values import as_primitive, nan_to_null
from tabletwin.operators.melting import ColumnName, ColumnSet, melt_tuples
from tabletwin.runtime import (
    MAX_TASK_ROWS,
    broadcast_if_small,
    for_each,
    get_session,
    union_all,
)
from tabletwin.schema import Tables

SKETCH_PRECISION = 15
BLOCK_ROWS = 100_000
MAX_BROADCAST_BLOCKS = 2_000_000
# Up to this many distinct tuples, map-side aggregation leaves little data to shuffle.
FEW_TUPLES = 20_000
COUNT_SCHEMA = (
    "subject bigint, total_rows bigint, distinct_count bigint, null_rows bigint"
)
AGREEMENT_SCHEMA = "subject bigint, backwards boolean, cause string, block bigint, rows bigint, agreeing bigint"

# Called with a block's rows, the anchor column name and a mapping from each subject to its columns.
BlockCounter = Callable[[pa.Table, str, Mapping[int, list[str]]], pa.Table]


class ColumnSketch(NamedTuple):
    """A column's exact row and null counts, and its approximate distinct count (0.6% standard error)."""

    rows: int
    nulls: int
    distinct: int


def sketch_columns(
    tables: Tables, columns: Sequence[ColumnName]
) -> dict[ColumnName, ColumnSketch]:
    """Sketch the columns with HyperLogLog in one scan per table, without shuffling values. NaN counts as null."""

    def build_metrics(subject: int) -> dict[str, object]:
        return {
            "subject": subject,
            "rows": "count(*)",
            "nulls": f"count(*) - count(hash_{subject})",
            "estimate": f"hll_sketch_estimate(hll_sketch_agg(hash_{subject}, {SKETCH_PRECISION}))",
        }

    def sketch_table(table: str) -> DataFrame:
        df = tables[table]
        exprs = {
            n: nan_to_null(df.schema[column])
            for n, (name, column) in enumerate(columns)
            if name == table
        }
        hashes = df.selectExpr(
            *(
                f"nvl2({expr}, xxhash64({expr}), NULL) AS hash_{n}"
                for n, expr in exprs.items()
            )
        )
        return hashes.selectExpr(explode_records(map(build_metrics, exprs)))

    results = union_all(map(sketch_table, dict(columns))).collect() if columns else []
    return {
        columns[subject]: ColumnSketch(*metrics)
        for subject, *metrics in sorted(results)
    }


def distinct_counts(
    tables: Tables,
    sets: Sequence[ColumnSet],
    sketches: Mapping[ColumnName, ColumnSketch] | None = None,
) -> DataFrame:
    """Return exact ``total_rows``, ``distinct_count`` and ``null_rows`` per ``subject`` (an index into ``sets``).

    Null counts as a value, and empty tables produce no rows. Without ``sketches``, every set's tuples are shuffled.
    With them, sets with the same *anchor* (highest-cardinality column) share one shuffle of the rows. Equal tuples
    have equal anchor values, so rows can be hashed into blocks by anchor and each block counted independently.
    """
    partial_counts, tuples = _aggregate_by_blocks(
        tables, sets, sketches, _count_block, COUNT_SCHEMA
    )
    if tuples is not None:
        count_exprs = [
            "subject",
            "count AS total_rows",
            "1 AS distinct_count",
            "IF(has_null, count, 0) AS null_rows",
        ]
        partial_counts.append(tuples.selectExpr(*count_exprs))
    sums = [
        F.expr(f"sum({metric}) AS {metric}")
        for metric in ("total_rows", "distinct_count", "null_rows")
    ]
    return union_all(partial_counts).groupBy("subject").agg(*sums)


def agreement_counts(
    tables: Tables,
    pairs: Sequence[ColumnSet],
    sketches: Mapping[ColumnName, ColumnSketch],
) -> DataFrame:
    """Count total ``rows`` per string column pair, and ``agreeing`` rows whose second value is the mode for their first.

    ``subject`` is the index into ``pairs``. Each pair is also counted in reverse (``backwards``). Null counts as a value.
    """
    partial_counts, tuples = _aggregate_by_blocks(
        tables, pairs, sketches, _count_block_agreement, AGREEMENT_SCHEMA
    )
    if tuples is not None:
        directions = explode_records(
            [
                {"backwards": "false", "cause": "string_1"},
                {"backwards": "true", "cause": "string_2"},
            ]
        )
        partial_counts.append(
            tuples.selectExpr(
                "subject",
                directions,
                "-1L AS block",
                "count AS rows",
                "count AS agreeing",
            )
        )
    return (
        union_all(partial_counts)
        .groupBy("subject", "backwards", "cause", "block")
        .agg(F.expr("sum(rows) AS rows"), F.expr("max(agreeing) AS agreeing"))
        .groupBy("subject", "backwards")
        .agg(F.expr("sum(rows) AS rows"), F.expr("sum(agreeing) AS agreeing"))
    )


def _aggregate_by_blocks(
    tables: Tables,
    sets: Sequence[ColumnSet],
    sketches: Mapping[ColumnName, ColumnSketch] | None,
    count: BlockCounter,
    schema: str,
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the results of ``count`` on each anchor's blocks, and tuple counts for unanchored sets and skewed blocks."""
    by_anchor: dict[tuple[str, str | None], dict[int, tuple[str, ...]]] = {}
    for subject, (table, columns) in enumerate(sets):
        anchor = (
            _choose_anchor_column(
                {column: sketches[table, column] for column in columns}
            )
            if sketches
            else None
        )
        by_anchor.setdefault((table, anchor), {})[subject] = columns

    anchors = [(table, anchor) for table, anchor in by_anchor if anchor]
    blocks = for_each(
        get_session(tables),
        anchors,
        lambda key: _blocks(tables[key[0]], key[1], sketches[key].rows),
    )
    block_counts = [
        _count_per_block(blocks[key], key[1], by_anchor[key], count, schema)
        for key in anchors
    ]
    melted = [
        melt_tuples(tables[table], by_anchor[table, anchor])
        for table, anchor in by_anchor
        if not anchor
    ]
    melted += [
        melt_tuples(blocks[key].crowded, by_anchor[key])
        for key in anchors
        if blocks[key].crowded is not None
    ]
    if not melted:
        return block_counts, None
    tuples = union_all(melted)
    return block_counts, tuples.groupBy(*tuples.columns).count()


def _choose_anchor_column(members: Mapping[str, ColumnSketch]) -> str | None:
    """Return the highest-cardinality column, or None for a single column or too few tuples to benefit from blocks."""
    if (
        len(members) == 1
        or math.prod(sketch.distinct + 1 for sketch in members.values()) <= FEW_TUPLES
    ):
        return None
    return max(members, key=lambda column: members[column].distinct)


class _Blocks(NamedTuple):
    """Rows tagged with a ``_block`` ID, split into blocks that fit in one task and any that are oversized by hot keys."""

    number: int
    fitting: DataFrame
    crowded: DataFrame | None = None


def _blocks(df: DataFrame, anchor: str, rows: int) -> _Blocks:
    num_blocks = max(1, rows // BLOCK_ROWS)
    block_expr = f"pmod(xxhash64({nan_to_null(df.schema[anchor])}), {num_blocks})"
    df = df.withColumn("_block", F.expr(block_expr))
    if rows <= MAX_TASK_ROWS:
        return _Blocks(num_blocks, df)
    oversized = (
        df.groupBy("_block").count().filter(f"count > {MAX_TASK_ROWS}").select("_block")
    )
    oversized = broadcast_if_small(oversized, MAX_BROADCAST_BLOCKS)
    if oversized.isEmpty():
        return _Blocks(num_blocks, df)
    return _Blocks(
        num_blocks,
        df.join(oversized, "_block", "left_anti"),
        df.join(oversized, "_block", "left_semi"),
    )


def _count_per_block(
    blocks: _Blocks,
    anchor: str,
    sets: Mapping[int, tuple[str, ...]],
    count: BlockCounter,
    schema: str,
) -> DataFrame:
    df = blocks.fitting
    required_columns = dict.fromkeys(
        column for columns in sets.values() for column in columns
    )
    aliases = {column: f"column_{n}" for n, column in enumerate(required_columns)}
    exprs = [
        f"{as_primitive(df.schema[column])[1]} AS {alias}"
        for column, alias in aliases.items()
    ]
    aliased_sets = {
        subject: [aliases[column] for column in columns]
        for subject, columns in sets.items()
    }
    grouped = (
        df.selectExpr("_block", *exprs)
        .repartition(blocks.number, "_block")
        .groupBy("_block")
    )
    return grouped.applyInArrow(
        lambda rows: count(rows, aliases[anchor], aliased_sets), schema
    )


def _count_block(block: pa.Table, _: str, sets: Mapping[int, list[str]]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "subject": subject,
                "total_rows": len(block),
                "distinct_count": len(
                    block.group_by(columns, use_threads=False).aggregate([])
                ),
                "null_rows": len(block) - len(block.select(columns).drop_null()),
            }
            for subject, columns in sets.items()
        ]
    )


def _count_block_agreement(
    block: pa.Table, anchor: str, pairs: Mapping[int, list[str]]
) -> pa.Table:
    """Sum agreement counts for anchor values, which never span blocks, and emit partial counts for other values."""
    results = []
    for subject, pair in pairs.items():
        pair_counts = block.group_by(pair, use_threads=False).aggregate(
            [([], "count_all")]
        )
        for is_reversed, column in zip((False, True), pair):
            stats = pair_counts.group_by(column, use_threads=False).aggregate(
                [("count_all", "sum"), ("count_all", "max")]
            )
            keys, block_id, counts = (
                stats[column],
                -1,
                [stats["count_all_sum"], stats["count_all_max"]],
            )
            if column == anchor:
                keys, block_id, counts = (
                    keys[:1],
                    block["_block"][0],
                    [[pc.sum(array)] for array in counts],
                )
            subjects, directions, block_ids = (
                pa.repeat(label, len(keys))
                for label in (subject, is_reversed, block_id)
            )
            names = ["subject", "backwards", "cause", "block", "rows", "agreeing"]
            results.append(
                pa.table([subjects, directions, keys, block_ids, *counts], names)
            )
    return pa.concat_tables(results).combine_chunks()
