"""Preserve the size and direction of the lags between child and parent time columns.

A copula correlates an item's booking time with its case's opening time, but over a range of years the two can still
end up weeks apart. Each child table is therefore anchored to the parent time column that its own times follow most
closely, and the lags are modelled as additional columns. Each generated time is then shifted to match its sampled
lag. Columns connected by order rules share one shift, which preserves the intervals between them. Shifts are in whole
days to preserve the time of day, unless all the columns are timestamps and the typical lags span at most a day.

Parents are shifted before their children, so lags hold along a chain of tables. Each link needs one skew-safe join.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import MICROS_PER_DAY, as_micros, from_micros
from tabletwin.model.chronology import (
    TYPICAL_RANGE_QUANTILES,
    get_eligible_time_columns,
)
from tabletwin.model.numeric import SECONDS_PER_DAY, fit_numeric
from tabletwin.model.reshaping import GeneratedTables, Reshaped, Structure
from tabletwin.operators.lags import (
    time_lag_sql,
    parent_column_alias,
    floor_div_sql,
    with_parent_times,
)
from tabletwin.operators.melting import ColumnName
from tabletwin.operators.order_rules import OrderRule, discover_order_rules
from tabletwin.runtime import run_concurrently, for_each, materialize, get_session
from tabletwin.schema import Link

# A time column follows its parent's if the lag's typical range is below this fraction of the column's typical range.
NARROW_LAG = 0.25


def lag_column(column: str) -> str:
    return f"({column} - parent)"


@dataclass(frozen=True)
class Anchor:
    """The time columns of a child table that are anchored to one time column of its parent.

    Attributes:
        link: The link to the parent table.
        parent_times: The parent's time columns, with the anchor column first.
        columns: The anchored child columns, narrowest relative lag first.
        groups: Groups of anchored columns that share a shift, set by the group's first non-null column in each row.
        unit: The unit of lags and shifts, in microseconds.
        lows: The minimum real value of each anchored column, in microseconds.
        highs: The maximum real value of each anchored column, in microseconds.
        rules: The real order rules between anchored and unshifted columns, with rules on parent columns first.
    """

    link: Link
    parent_times: list[str]
    columns: list[str]
    groups: list[list[str]]
    unit: int
    lows: list[int]
    highs: list[int]
    rules: list[OrderRule]

    @property
    def table(self) -> str:
        return self.link.child_table

    def restore(self, generated: GeneratedTables) -> DataFrame:
        """Apply the sampled lags, unless the parent or its time is missing. Order rules override the real range."""
        child_df = materialize(generated.tables[self.table].rows)
        parent_df = generated.tables[self.link.parent_table].rows
        rows = with_parent_times(child_df, parent_df, self.link, self.parent_times)
        rows = rows.withColumns(
            {
                f"_shift_{i}": self._shift(rows, group)
                for i, group in enumerate(self.groups)
            }
        )
        shifted = {
            field.name: from_micros(
                f"({as_micros(field)} + _shift_{i} * {self.unit})", field.dataType
            )
            for i, group in enumerate(self.groups)
            for field in (rows.schema[column] for column in group)
        }
        output_columns = (
            column
            for column in child_df.columns
            if column not in map(lag_column, self.columns)
        )
        return rows.selectExpr(
            *(
                f"{shifted.get(column, quoted(column))} AS {quoted(column)}"
                for column in output_columns
            )
        )

    def _shift(self, rows: DataFrame, group: Sequence[str]) -> Column:
        def micros_sql(column: str) -> str:
            return as_micros(rows.schema[column])

        def units_between(earlier: str | int, later: str | int) -> str:
            return floor_div_sql(f"{later} - {earlier}", self.unit)

        anchor_alias = parent_column_alias(self.link, self.parent_times[0])
        lag_deltas = (
            f"{quoted(lag_column(column))} - {time_lag_sql(rows, column, anchor_alias, self.unit)}"
            for column in group
        )
        shift = f"coalesce({', '.join(lag_deltas)}, 0)"
        for column, low, high in zip(self.columns, self.lows, self.highs):
            if column in group:
                shift = f"least(greatest({shift}, -{units_between(low, micros_sql(column))}), {units_between(micros_sql(column), high)})"
        for _, earlier, later in self.rules:
            if earlier in group:
                shift = f"least({shift}, {units_between(micros_sql(earlier), micros_sql(later))})"
            elif later in group:
                shift = f"greatest({shift}, -{units_between(micros_sql(earlier), micros_sql(later))})"
        return F.expr(shift)


def get_lag_columns(structures: Iterable[Structure]) -> list[ColumnName]:
    return [
        (structure.table, lag_column(c))
        for structure in structures
        if isinstance(structure, Anchor)
        for c in structure.columns
    ]


class _LagStats(NamedTuple):
    """The width of a lag's typical range, in ``seconds`` and as a fraction (``share``) of the child column's."""

    share: float
    seconds: float
    link: Link
    parent_time: str
    column: str


def _find_narrow_lags(
    joined_df: DataFrame, link: Link, times: Mapping[str, list[str]]
) -> list[_LagStats]:
    child_times = times[link.child_table]
    parent_times = times[link.parent_table]
    pairs = list(product(parent_times, child_times))
    micros_exprs = [as_micros(joined_df.schema[column]) for column in child_times]
    micros_exprs += [
        time_lag_sql(joined_df, column, parent_column_alias(link, time), 1)
        for time, column in pairs
    ]
    seconds_df = materialize(
        joined_df.selectExpr(
            *(f"{expr} / 1e6D AS seconds_{i}" for i, expr in enumerate(micros_exprs))
        )
    )
    marginals = fit_numeric(
        {"lags": seconds_df}, [("lags", column) for column in seconds_df.columns]
    ).values()
    spans = {
        key: np.ptp(marginal.quantiles(TYPICAL_RANGE_QUANTILES))
        for key, marginal in zip([*child_times, *pairs], marginals)
        if marginal.counts
    }
    narrow_pairs = (
        pair
        for pair in pairs
        if pair in spans and spans[pair] < NARROW_LAG * spans[pair[1]]
    )
    return [
        _LagStats(spans[pair] / spans[pair[1]], spans[pair], link, *pair)
        for pair in narrow_pairs
    ]


def _group_connected_columns(
    columns: Sequence[str], rules: Iterable[OrderRule]
) -> list[list[str]]:
    """Group ``columns`` into connected components, using ``rules`` as edges and preserving column order."""
    labels = {column: column for column in columns}
    for _, earlier, later in rules:
        if earlier in labels and later in labels:
            labels = {
                column: labels[earlier] if label == labels[later] else label
                for column, label in labels.items()
            }
    return [
        [column for column in columns if labels[column] == label]
        for label in dict.fromkeys(labels.values())
    ]


def _fit_anchor(
    df: DataFrame,
    joined_df: DataFrame,
    lags: Sequence[_LagStats],
    times: Mapping[str, list[str]],
    preserve_order_rules: bool,
) -> tuple[Anchor, DataFrame]:
    """Return the anchor for the narrowest lag, and ``df`` with lag columns. ``joined_df`` must use that lag's link."""
    _, span_seconds, link, anchor_column, _ = min(lags)
    table = link.child_table
    anchor_alias = parent_column_alias(link, anchor_column)
    columns = [
        lag.column
        for lag in sorted(lags)
        if (lag.link, lag.parent_time) == (link, anchor_column)
    ]
    parent_times = sorted(
        times[link.parent_table], key=lambda time: time != anchor_column
    )
    has_dates = any(
        joined_df.schema[column].dataType == DateType()
        for column in (anchor_alias, *columns)
    )
    unit = MICROS_PER_DAY if has_dates or span_seconds > SECONDS_PER_DAY else 1
    all_times = [
        *(parent_column_alias(link, time) for time in parent_times),
        *times[table],
    ]
    range_exprs = (
        ", ".join(f"{agg}({as_micros(df.schema[column])})" for column in columns)
        for agg in ("min", "max")
    )
    all_rules, ranges = run_concurrently(
        df.sparkSession,
        lambda: discover_order_rules({table: joined_df}, {table: all_times}),
        joined_df.selectExpr(*(f"array({expr})" for expr in range_exprs)).first,
    )
    rules = [
        rule
        for rule in all_rules
        if (rule.earlier in columns) != (rule.later in columns)
    ]
    rules.sort(key=lambda rule: {rule.earlier, rule.later} <= set(df.columns))
    lag_exprs = (
        f"{time_lag_sql(joined_df, column, anchor_alias, unit)} AS {quoted(lag_column(column))}"
        for column in columns
    )
    anchor = Anchor(
        link,
        parent_times,
        columns,
        _group_connected_columns(columns, all_rules if preserve_order_rules else []),
        unit,
        *ranges,
        rules,
    )
    return anchor, joined_df.selectExpr(*map(quoted, df.columns), *lag_exprs)


def with_lags(
    real: Reshaped, reserved: Collection[ColumnName], preserve_order_rules: bool
) -> Reshaped:
    """Fit an anchor and add lag columns for each table whose time columns closely follow a parent's.

    Keys and ``reserved`` columns are excluded. Set ``preserve_order_rules`` if generated rows keep their order rules.
    """
    spark = get_session(real.tables)
    tables = real.tables
    times = get_eligible_time_columns(real.schema, reserved)
    candidate_links = [
        link
        for link in real.schema.links
        if times[link.child_table] and times[link.parent_table]
    ]
    lags_by_table: dict[str, list[_LagStats]] = {
        table: [] for level in reversed(real.schema.levels()) for table in level
    }

    def join_parent(link: Link) -> DataFrame:
        return with_parent_times(
            tables[link.child_table],
            tables[link.parent_table],
            link,
            times[link.parent_table],
        )

    def fit_table(table: str) -> tuple[Anchor, DataFrame]:
        link = min(lags_by_table[table]).link
        return _fit_anchor(
            tables[table],
            cached_joins.get(link) or materialize(join_parent(link)),
            lags_by_table[table],
            times,
            preserve_order_rules,
        )

    # For tables with a single candidate link, materialize the join once and reuse it to measure and add the lags.
    single_links = [
        link
        for link in candidate_links
        if sum(other.child_table == link.child_table for other in candidate_links) == 1
    ]
    cached_joins = for_each(
        spark, single_links, lambda link: materialize(join_parent(link))
    )
    lags_by_link = for_each(
        spark,
        candidate_links,
        lambda link: _find_narrow_lags(
            cached_joins.get(link) or join_parent(link), link, times
        ),
    )
    for link, lags in lags_by_link.items():
        lags_by_table[link.child_table] += lags
    fitted = for_each(
        spark, [table for table, lags in lags_by_table.items() if lags], fit_table
    )
    return real.rewritten(
        [anchor for anchor, _ in fitted.values()],
        {table: df for table, (_, df) in fitted.items()},
    )
