"""Preserve the order of the timestamps within a row, and the gaps between them.

Two timestamps that are sampled separately can end up out of order when their gap is small relative to their range,
however strongly they correlate. The gap of each order rule is therefore modelled as an extra column, and a generated
timestamp is rebuilt from a previously resolved timestamp and that gap.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import MICROS_PER_DAY, as_micros, from_micros
from tabletwin.model.numeric import fit_numeric
from tabletwin.model.reshaping import GeneratedTables, Reshaped, Structure
from tabletwin.operators.melting import ColumnName
from tabletwin.operators.order_rules import OrderRule, discover_order_rules
from tabletwin.runtime import run_concurrently, for_each, get_session
from tabletwin.schema import RelationalSchema

# These quantiles bound a column's typical range. Range widths within SIMILAR_WIDTH_RATIO are treated as similar.
TYPICAL_RANGE_QUANTILES = np.array([0.1, 0.9])
SIMILAR_WIDTH_RATIO = 2


def gap_column(rule: OrderRule) -> str:
    """Return the name of the column that holds a rule's gap in seconds."""
    return f"({rule.later} - {rule.earlier})"


@dataclass(frozen=True)
class Chronology:
    """The order ``rules`` of one table, sorted by ascending gap.

    ``columns`` are listed in evaluation order. ``lows`` and ``highs`` are their real bounds in microseconds.
    """

    table: str
    rules: list[OrderRule]
    columns: list[str]
    lows: list[int]
    highs: list[int]

    def restore(self, generated: GeneratedTables) -> DataFrame:
        df, gap_columns = generated.tables[self.table].rows, list(
            map(gap_column, self.rules)
        )
        index_pairs = [
            (self.columns.index(rule.earlier), self.columns.index(rule.later))
            for rule in self.rules
        ]
        fields = [df.schema[column] for column in self.columns]
        units = [
            MICROS_PER_DAY if isinstance(field.dataType, DateType) else 1
            for field in fields
        ]
        limits = list(zip(self.lows, self.highs, units))

        @F.arrow_udf(", ".join(f"time_{i} bigint" for i in range(len(fields))))
        def rebuild_timestamps_udf(*columns: pa.Array) -> pa.Array:
            times = _rebuild_timestamps(
                columns[: len(limits)],
                dict(zip(index_pairs, columns[len(limits) :])),
                limits,
            )
            return pa.StructArray.from_arrays(
                times, [f"time_{i}" for i in range(len(times))]
            )

        df = df.withColumn(
            "_times",
            rebuild_timestamps_udf(
                *(F.expr(as_micros(field)) for field in fields),
                *map(quoted, gap_columns),
            ),
        )
        time_exprs = {
            field.name: F.expr(from_micros(f"_times.time_{i}", field.dataType))
            for i, field in enumerate(fields)
        }
        return df.withColumns(time_exprs).drop("_times", *gap_columns)


def _rebuild_timestamps(
    sampled: Sequence[pa.Array],
    gaps: Mapping[tuple[int, int], pa.Array],
    limits: Sequence[tuple[int, int, int]],
) -> list[pa.Array]:
    """Rebuild each microsecond column from the first of ``gaps`` that links it to a resolved, non-null column.

    Sampled nulls stay null, and the sampled value is used if there is no such column. The result is rounded and clamped
    to its ``limits`` (low, high, unit) and to the bounds set by the resolved columns it is linked to. If no value fits
    those bounds, no real row has one there either, so the result is null.
    """
    times = [column.fill_null(0).to_numpy() for column in sampled]
    not_null = [column.is_valid().to_numpy(zero_copy_only=False) for column in sampled]
    for current, (lower, upper, unit) in enumerate(limits):
        for (earlier, later), gap_seconds in reversed(gaps.items()):
            if max(earlier, later) != current:
                continue
            anchor = min(earlier, later)
            gap_micros = np.rint(gap_seconds.to_numpy() * 1e6).astype(np.int64)
            times[current] = np.where(
                not_null[anchor],
                times[anchor] + (gap_micros if current == later else -gap_micros),
                times[current],
            )
            if current == later:
                lower = np.where(
                    not_null[anchor], np.maximum(lower, times[anchor]), lower
                )
            else:
                upper = np.where(
                    not_null[anchor], np.minimum(upper, times[anchor]), upper
                )
        times[current] = (
            np.minimum(np.maximum(times[current] + unit // 2, lower + unit - 1), upper)
            // unit
            * unit
        )
        not_null[current] = not_null[current] & (times[current] >= lower)
    return [pa.array(time, mask=~is_valid) for time, is_valid in zip(times, not_null)]


def _evaluation_order(
    widths: Mapping[str, tuple[float, float]], rules: Sequence[OrderRule]
) -> list[str]:
    """Order columns by ascending range width, breaking ties between similar widths by the shortest gap.

    Narrow columns come first because errors in a gap would distort them. The tie-break derives long gaps as sums of
    short ones, rather than short gaps as differences of long ones. ``widths`` holds the width of each column's typical
    range and of its full range, including sentinel values.
    """
    order: list[str] = []

    def get_priority(column: str) -> tuple[int, float]:
        rule_indexes = (
            i
            for i, (_, *pair) in enumerate(rules)
            if column in pair and not set(pair).isdisjoint(order)
        )
        return next(rule_indexes, len(rules)), widths[column][1]

    while remaining := [column for column in widths if column not in order]:
        max_width = SIMILAR_WIDTH_RATIO * min(widths[column][0] for column in remaining)
        order.append(
            min(
                (column for column in remaining if widths[column][0] <= max_width),
                key=get_priority,
            )
        )
    return order


def get_order_rules(structures: Iterable[Structure]) -> list[OrderRule]:
    return [
        rule
        for structure in structures
        if isinstance(structure, Chronology)
        for rule in structure.rules
    ]


def get_eligible_time_columns(
    schema: RelationalSchema, reserved: Collection[ColumnName]
) -> dict[str, list[str]]:
    """Return each table's date and timestamp columns, excluding keys and ``reserved`` columns."""
    return {
        table: [
            c
            for c in struct.names
            if schema.role(table, c) == "datetime" and (table, c) not in reserved
        ]
        for table, struct in schema.tables.items()
    }


def with_gaps(dataset: Reshaped, reserved: Collection[ColumnName]) -> Reshaped:
    """Discover the order rules of all tables and add their gap columns. Keys and ``reserved`` columns are excluded."""
    time_columns = get_eligible_time_columns(dataset.schema, reserved)
    all_rules = discover_order_rules(dataset.tables, time_columns)

    def fit_chronology(table: str) -> tuple[Chronology, DataFrame]:
        df = dataset.tables[table]
        rules = [rule for rule in all_rules if rule.table == table]
        micros_exprs = {
            c: as_micros(df.schema[c])
            for c in time_columns[table]
            if any(c in rule[1:] for rule in rules)
        }
        gap_exprs = {
            rule: f"({micros_exprs[rule.later]} - {micros_exprs[rule.earlier]}) / 1e6D"
            for rule in rules
        }
        agg_exprs = [
            f"array(min({time}), max({time}))" for time in micros_exprs.values()
        ]
        agg_exprs += [
            f"avg(CAST(log1p({gap}) AS DECIMAL(9, 3)))" for gap in gap_exprs.values()
        ]
        summary, marginals = run_concurrently(
            df.sparkSession,
            df.selectExpr(*agg_exprs).first,
            lambda: fit_numeric(
                dataset.tables, [(table, column) for column in micros_exprs]
            ),
        )
        stats = dict(zip([*micros_exprs, *rules], summary))
        rules.sort(key=stats.get)
        widths = {
            c: (
                np.ptp(marginals[table, c].quantiles(TYPICAL_RANGE_QUANTILES)),
                np.ptp(stats[c]),
            )
            for c in micros_exprs
        }
        columns = _evaluation_order(widths, rules)
        chronology = Chronology(
            table,
            rules,
            columns,
            *([stats[column][bound] for column in columns] for bound in (0, 1)),
        )
        return chronology, df.withColumns(
            {gap_column(rule): F.expr(gap) for rule, gap in gap_exprs.items()}
        )

    fitted = for_each(
        get_session(dataset.tables),
        dict.fromkeys(rule.table for rule in all_rules),
        fit_chronology,
    ).values()
    return dataset.rewritten(
        [chronology for chronology, _ in fitted],
        {chronology.table: df for chronology, df in fitted},
    )
