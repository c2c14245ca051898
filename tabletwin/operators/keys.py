"""Primary key discovery and duplicate key detection."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted, string_literal
from tabletwin.functions.values import as_text
from tabletwin.operators.counting import ColumnSketch, distinct_counts, sketch_columns
from tabletwin.operators.melting import ColumnName, ColumnSet
from tabletwin.operators.profiling import comparable_columns
from tabletwin.operators.skew import lookup
from tabletwin.runtime import for_each, materialize_by_column, get_session, union_all
from tabletwin.schema import Tables

MIN_UNIQUENESS = 0.999
# A sketch rules a column out only when its estimate falls short by over ten standard errors.
SKETCH_MARGIN = 0.93


class KeyCandidate(NamedTuple):
    """A non-null column set that is unique or nearly so. ``uniqueness`` is None if it wasn't measured."""

    table: str
    columns: tuple[str, ...]
    uniqueness: float | None


def could_be_key(sketches: Sequence[ColumnSketch], min_uniqueness: float) -> bool:
    """Return whether the sketched columns have rows, no nulls and enough combined cardinality to be a key."""
    max_distinct = math.prod(sketch.distinct / SKETCH_MARGIN + 1 for sketch in sketches)
    return (
        not any(sketch.nulls for sketch in sketches)
        and 0 < sketches[0].rows * min_uniqueness <= max_distinct
    )


def find_key_candidates(
    tables: Tables,
    min_uniqueness: float = MIN_UNIQUENESS,
    max_size: int = 2,
    supersets: Literal["list", "measure", "skip"] = "list",
    sketches: Mapping[ColumnName, ColumnSketch] | None = None,
) -> list[KeyCandidate]:
    """Find sets of up to ``max_size`` non-null columns with ``distinct tuples / rows >= min_uniqueness``.

    Candidates are ordered by table, size and column position. A superset of a candidate qualifies without
    scanning the data; ``supersets`` controls whether to list these, also measure them, or skip them to return
    only minimal keys. All other sets are counted exactly, unless the column sketches rule them out.
    """
    sketches = sketches or sketch_columns(tables, comparable_columns(tables))
    non_null_columns = {
        t: [
            column
            for (column_table, column), s in sketches.items()
            if column_table == t and not s.nulls
        ]
        for t in tables
    }
    candidates: dict[ColumnSet, float | None] = {}
    for size in range(1, max_size + 1):
        smaller_keys, to_measure = dict(candidates), []
        for table, columns in (
            (t, columns)
            for t in tables
            for columns in itertools.combinations(non_null_columns[t], size)
        ):
            subsets = (
                (table, key)
                for subset_size in range(1, size)
                for key in itertools.combinations(columns, subset_size)
            )
            subset_ratios = [
                smaller_keys[subset] for subset in subsets if subset in smaller_keys
            ]
            if subset_ratios and supersets == "skip":
                continue
            if 1.0 in subset_ratios or (subset_ratios and supersets == "list"):
                candidates[table, columns] = 1.0 if 1.0 in subset_ratios else None
            elif could_be_key(
                [sketches[table, column] for column in columns], min_uniqueness
            ):
                to_measure.append((table, columns))
        ratios = uniqueness(tables, to_measure, sketches)
        candidates |= {
            column_set: ratio
            for column_set, ratio in ratios.items()
            if ratio >= min_uniqueness
        }

    def sort_key(column_set: ColumnSet) -> tuple:
        table, columns = column_set
        return (
            list(tables).index(table),
            len(columns),
            [non_null_columns[table].index(column) for column in columns],
        )

    return [
        KeyCandidate(*column_set, candidates[column_set])
        for column_set in sorted(candidates, key=sort_key)
    ]


def uniqueness(
    tables: Tables,
    column_sets: Sequence[ColumnSet],
    sketches: Mapping[ColumnName, ColumnSketch] | None = None,
) -> dict[ColumnSet, float]:
    """Compute exact ``distinct tuples / rows`` per column set, counting null as a value and omitting empty tables."""
    counts = (
        distinct_counts(tables, column_sets, sketches).collect() if column_sets else []
    )
    return {
        column_sets[row.subject]: row.distinct_count / row.total_rows for row in counts
    }


def enumerate_candidates(
    candidates: Sequence[KeyCandidate],
) -> list[tuple[int, KeyCandidate]]:
    """Pair each candidate with its 1-based rank within its table."""
    by_table = itertools.groupby(candidates, key=lambda candidate: candidate.table)
    return [pair for _, group in by_table for pair in enumerate(group, start=1)]


def find_duplicate_keys(tables: Tables, keys: Mapping[str, str]) -> DataFrame:
    """Find duplicate key values. ``versions`` is 1 for exact duplicate rows and higher for conflicting ones.

    Keys are counted first, so full rows are compared only for duplicate keys.
    """

    def find_table_duplicates(table: str) -> DataFrame:
        df = tables[table]
        keyed = df.withColumn("_key", F.expr(as_text(df.schema[keys[table]])))
        duplicate_keys = materialize_by_column(
            keyed.groupBy("_key").count().filter("count > 1").select("_key")
        )
        return (
            lookup(keyed, duplicate_keys, "_key", "left_semi")
            .groupBy(*map(quoted, keyed.columns))
            .agg(F.expr("count(*) AS _copies"))
            .groupBy(F.col("_key").alias("key_value"))
            .agg(F.expr("sum(_copies) AS row_count"), F.expr("count(*) AS versions"))
            .selectExpr(f"{string_literal(table)} AS table_name", "*")
        )

    return union_all(
        for_each(get_session(tables), keys, find_table_duplicates).values()
    )
