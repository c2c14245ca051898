"""Enforce row-level constraints between numeric columns: sums, products and inequalities.

A table's numeric columns are resolved in sequence. In each formula, one column is computed from the other two. Any
other column is clamped between the resolved columns that bound it. Its gap to the closest of these, a difference or a
ratio, is modelled as an additional column. If the gap's spread is small relative to the column's, as with a day's low
and high price, the column is always rebuilt from the gap; otherwise only where its sampled value is out of bounds.

A computed column follows its formula even if the result leaves its real range or crosses a previously resolved bound.
Restoring is a pure SQL projection, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.sql import double_literal, quoted
from tabletwin.functions.values import as_number
from tabletwin.model.reshaping import GeneratedTables, Reshaped, Structure
from tabletwin.operators.melting import ColumnName
from tabletwin.operators.number_rules import (
    AT_MOST,
    PRODUCT,
    NumberRule,
    infer_decimal_places,
    discover_number_rules,
    round_sql,
)
from tabletwin.runtime import run_concurrently, for_each, get_session

# A gap is narrow if its standard deviation is below this fraction of the rebuilt column's standard deviation.
NARROW_GAP_RATIO = 0.5
WIDE_OPERAND_RATIO = 1.5


class Recipe(NamedTuple):
    """An arithmetic operation on two columns."""

    left: str
    operator: str
    right: str

    def applied(self, df: DataFrame) -> str:
        left, right = (
            as_number(df.schema[column]) for column in (self.left, self.right)
        )
        return (
            f"try_divide({left}, {right})"
            if self.operator == "/"
            else f"({left} {self.operator} {right})"
        )


@dataclass(frozen=True)
class Computed:
    """A column computed from a formula, falling back to its sampled value where an operand is null.

    ``filled`` is its non-null rate in rows where both operands are non-null, and ``filled_anyway`` in the other rows.
    """

    column: str
    decimals: int | None
    recipe: Recipe
    filled: float
    filled_anyway: float

    def settled(self, df: DataFrame, draws: RandomDraws) -> DataFrame:
        sampled = as_number(df.schema[self.column])
        computed = round_sql(self.recipe.applied(df), self.decimals)
        non_null_rate = f"IF({computed} IS NULL, {double_literal(self.filled_anyway)}, {double_literal(self.filled)})"
        value_sql = f"IF({draws.uniform(f'filled {self.column}')} < {non_null_rate}, coalesce({computed}, {sampled}), NULL)"
        return _replace_numeric_column(df, self.column, value_sql)


@dataclass(frozen=True)
class Bounded:
    """A column clamped to [``low``, ``high``], and bounded below by ``floors`` and above by ``ceilings``.

    ``recipe`` rebuilds it from one bounding column and their gap, in every row if ``always`` is set and otherwise only
    where it is out of bounds. Sampled nulls are preserved. If no value satisfies the bounds, the result is null,
    since no real row has a value in that case either.
    """

    column: str
    decimals: int | None
    recipe: Recipe
    always: bool
    low: float
    high: float
    floors: list[str]
    ceilings: list[str]

    def settled(self, df: DataFrame) -> DataFrame:
        unit = 0 if self.decimals is None else 10**-self.decimals

        def bound_sql(
            array_func: str,
            range_limit: float,
            bound_columns: Sequence[str],
            inward_sign: int,
        ) -> str:
            bounds = [
                double_literal(range_limit),
                *(as_number(df.schema[column]) for column in bound_columns),
            ]
            exact = f"{array_func}(array({', '.join(bounds)}))"
            rounded, next_inward = (
                round_sql(f"{exact} + {double_literal(offset)}", self.decimals)
                for offset in (0, inward_sign * unit)
            )
            return f"IF(({rounded} - {exact}) * {inward_sign} < 0, {next_inward}, {rounded})"

        sampled, source = (
            as_number(df.schema[column]) for column in (self.column, self.recipe.left)
        )
        rebuilt = round_sql(self.recipe.applied(df), self.decimals)
        rebuilt = (
            f"IF({source} = 0, NULL, {rebuilt})"
            if self.recipe.operator == "*"
            else rebuilt
        )
        bound_exprs = {
            "_floor": F.expr(bound_sql("array_max", self.low, self.floors, 1)),
            "_ceiling": F.expr(bound_sql("array_min", self.high, self.ceilings, -1)),
        }
        unclamped = f"IF({self.always} OR {sampled} < _floor OR {sampled} > _ceiling, coalesce({rebuilt}, {sampled}), {sampled})"
        value_sql = f"IF({sampled} IS NULL OR _floor > _ceiling, NULL, least(greatest({unclamped}, _floor), _ceiling))"
        return _replace_numeric_column(
            df.withColumns(bound_exprs), self.column, value_sql
        ).drop(*bound_exprs, self.recipe.right)


def _replace_numeric_column(df: DataFrame, column: str, value_sql: str) -> DataFrame:
    """Replace ``column`` with ``value_sql`` cast to the column's type. Values that don't fit the type become null."""
    return df.withColumn(
        column,
        F.expr(f"try_cast({value_sql} AS {df.schema[column].dataType.simpleString()})"),
    )


@dataclass(frozen=True)
class Arithmetic:
    """The ``rules`` between one table's numeric columns, and the ``steps`` that enforce them."""

    table: str
    rules: list[NumberRule]
    steps: list[Computed | Bounded]

    def restore(self, generated: GeneratedTables) -> DataFrame:
        df = generated.tables[self.table].rows
        draws = RandomDraws(generated.seed, self.table, "_row")
        for step in self.steps:
            df = (
                step.settled(df, draws)
                if isinstance(step, Computed)
                else step.settled(df)
            )
        return df


def get_number_rules(structures: Iterable[Structure]) -> list[NumberRule]:
    return [
        rule
        for structure in structures
        if isinstance(structure, Arithmetic)
        for rule in structure.rules
    ]


def get_always_drawn_columns(structures: Iterable[Structure]) -> list[ColumnName]:
    """Return the gap columns and computed columns, whose nulls depend on those of their operands."""
    steps = (
        (structure.table, step)
        for structure in structures
        if isinstance(structure, Arithmetic)
        for step in structure.steps
    )
    return [
        (table, step.column if isinstance(step, Computed) else step.recipe.right)
        for table, step in steps
    ]


class _ColumnStats(NamedTuple):
    """A column's range, and the standard deviations of its values and of their logarithms."""

    low: float
    high: float
    spread: float
    log_spread: float


class _GapCandidate(NamedTuple):
    """A way to rebuild a column from a bounding ``source`` column; ``width`` is gap stddev over column stddev."""

    width: float
    source: str
    is_ratio: bool


def _profile_columns(
    df: DataFrame, columns: Sequence[str], inequalities: Sequence[tuple[str, str]]
) -> tuple[dict[str, _ColumnStats], dict[str, list[_GapCandidate]]]:
    """Compute each column's statistics and gap candidates.

    A gap is modelled as a ratio if both columns are non-negative and their difference grows with their values.
    """
    numeric_exprs = {column: as_number(df.schema[column]) for column in columns}

    def stats_array_sql(*aggs: str) -> str:
        return (
            f"array({', '.join(f'coalesce(nanvl({agg}, NULL), 0D)' for agg in aggs)})"
        )

    pairs = [
        (numeric_exprs[smaller], numeric_exprs[larger])
        for smaller, larger in inequalities
    ]
    stats_row = df.selectExpr(
        *(
            stats_array_sql(
                f"min({x})", f"max({x})", f"stddev({x})", f"stddev(ln({x}))"
            )
            for x in numeric_exprs.values()
        ),
        *(
            stats_array_sql(
                f"stddev({y} - {x})",
                f"stddev(ln({y}) - ln({x}))",
                f"regr_slope(ln({y} - {x}), ln({y}))",
            )
            for x, y in pairs
        ),
    ).first()
    stats = {
        column: _ColumnStats(*values) for column, values in zip(columns, stats_row)
    }
    gap_candidates: dict[str, list[_GapCandidate]] = {column: [] for column in columns}
    for pair, (stddev, log_stddev, slope) in zip(
        inequalities, stats_row[len(columns) :]
    ):
        is_ratio = stats[pair[0]].low >= 0 and slope > 0.5
        for column, source in (pair, pair[::-1]):
            gap_stddev, column_stddev = (
                (log_stddev, stats[column].log_spread)
                if is_ratio
                else (stddev, stats[column].spread)
            )
            gap_candidates[column].append(
                _GapCandidate(
                    round(gap_stddev / column_stddev, 6) if column_stddev else 1.0,
                    source,
                    is_ratio,
                )
            )
    return stats, gap_candidates


def _transitive_dependencies(column: str, recipes: Mapping[str, Recipe]) -> set[str]:
    """Return ``column`` and every column it is directly or indirectly computed from."""
    operands = recipes[column][::2] if column in recipes else ()
    return {column}.union(
        *(_transitive_dependencies(operand, recipes) for operand in operands)
    )


def _solve_formulas(
    formulas: Sequence[NumberRule], stats: Mapping[str, _ColumnStats]
) -> dict[str, Recipe]:
    """Solve each formula for a distinct column, avoiding dependency cycles. Skip formulas with no eligible column.

    If an operand has a much larger spread than its sum, the formula is solved for that operand, because the errors of
    two high-variance columns would distort the sum.
    """
    recipes: dict[str, Recipe] = {}
    for _, result, kind, (a, b), _ in sorted(
        formulas, key=lambda rule: rule.kind != PRODUCT
    ):
        if kind == PRODUCT:
            solutions = {result: Recipe(a, "*", b)}
        else:
            solutions = {
                result: Recipe(a, "+", b),
                a: Recipe(result, "-", b),
                b: Recipe(result, "-", a),
            }
        eligible = [
            column
            for column, recipe in solutions.items()
            if column not in recipes
            and all(
                column not in _transitive_dependencies(operand, recipes)
                for operand in recipe[::2]
            )
        ]
        if eligible:
            target = max(
                eligible,
                key=lambda column: stats[column].spread
                * (WIDE_OPERAND_RATIO if column == result else 1),
            )
            recipes[target] = solutions[target]
    return recipes


def _evaluation_order(
    recipes: Mapping[str, Recipe], gap_candidates: Mapping[str, list[_GapCandidate]]
) -> list[str]:
    """Sort columns topologically, evaluating formulas as early as possible so the columns they bound can be adjusted.

    Other columns are prioritized by how many formulas depend on them, then by the narrowest gap to a resolved column.
    """
    order: list[str] = []

    def sort_key(column: str) -> tuple[bool, int, float]:
        num_dependents = sum(
            column in _transitive_dependencies(result, recipes) for result in recipes
        )
        min_gap_width = min(
            (gap.width for gap in gap_candidates[column] if gap.source in order),
            default=float("inf"),
        )
        return column not in recipes, -num_dependents, min_gap_width

    while remaining := [column for column in gap_candidates if column not in order]:
        order.append(
            min(
                (
                    column
                    for column in remaining
                    if _transitive_dependencies(column, recipes) <= {column, *order}
                ),
                key=sort_key,
            )
        )
    return order


def _non_null_rates(
    df: DataFrame, recipes: Mapping[str, Recipe]
) -> dict[str, list[float]]:
    """Return each computed column's non-null rate in rows where both operands are non-null, and in the other rows."""

    def rates_sql(column: str) -> str:
        is_non_null = f"int({as_number(df.schema[column])} IS NOT NULL)"
        computed = recipes[column].applied(df)
        rate_exprs = (
            f"coalesce(avg({is_non_null}) FILTER (WHERE {computed} IS {null_check}), 0D)"
            for null_check in ("NOT NULL", "NULL")
        )
        return f"array({', '.join(rate_exprs)})"

    return (
        dict(zip(recipes, df.selectExpr(*map(rates_sql, recipes)).first()))
        if recipes
        else {}
    )


def _fit_arithmetic(
    df: DataFrame, table: str, rules: list[NumberRule]
) -> tuple[Arithmetic, DataFrame]:
    columns = [
        name
        for name in df.columns
        if any(name in (rule.column, *rule.operands) for rule in rules)
    ]
    inequalities = [
        (rule.column, *rule.operands) for rule in rules if rule.kind == AT_MOST
    ]
    (stats, gap_candidates), decimals = run_concurrently(
        df.sparkSession,
        lambda: _profile_columns(df, columns, inequalities),
        lambda: infer_decimal_places(df, columns),
    )
    recipes = _solve_formulas([rule for rule in rules if rule.kind != AT_MOST], stats)
    # Sampled values stay within their real range, so inequalities between non-overlapping ranges need no enforcement.
    inequalities = [
        (a, b)
        for a, b in inequalities
        if stats[a].high > stats[b].low or a in recipes or b in recipes
    ]
    order = _evaluation_order(recipes, gap_candidates)
    non_null_rates = _non_null_rates(df, recipes)
    steps = []
    gap_exprs = {}
    for i, column in enumerate(order):
        lower_bounds = [other for other in order[:i] if (other, column) in inequalities]
        upper_bounds = [other for other in order[:i] if (column, other) in inequalities]
        uses_sampled_values = column not in recipes or non_null_rates[column][1] > 0
        if uses_sampled_values and (lower_bounds or upper_bounds):
            width, source, is_ratio = min(
                gap
                for gap in gap_candidates[column]
                if gap.source in lower_bounds + upper_bounds
            )
            gap_recipe = Recipe(column, "/" if is_ratio else "-", source)
            gap_exprs[gap_column := f"({' '.join(gap_recipe)})"] = F.expr(
                gap_recipe.applied(df)
            )
            recipe = Recipe(source, "*" if is_ratio else "+", gap_column)
            bounds = (*stats[column][:2], lower_bounds, upper_bounds)
            steps.append(
                Bounded(
                    column, decimals[column], recipe, width < NARROW_GAP_RATIO, *bounds
                )
            )
        if column in recipes:
            steps.append(
                Computed(
                    column, decimals[column], recipes[column], *non_null_rates[column]
                )
            )
    return Arithmetic(table, rules, steps), df.withColumns(gap_exprs)


def with_gaps(real: Reshaped, reserved: Collection[ColumnName]) -> Reshaped:
    """Discover each table's numeric constraints and add gap columns. Keys and ``reserved`` columns are excluded."""
    numeric_columns = {
        table: [
            c
            for c in struct.names
            if real.schema.role(table, c) == "numerical" and (table, c) not in reserved
        ]
        for table, struct in real.schema.tables.items()
    }
    rules = discover_number_rules(real.tables, numeric_columns)

    def fit_table(table: str) -> tuple[Arithmetic, DataFrame]:
        return _fit_arithmetic(
            real.tables[table], table, [rule for rule in rules if rule.table == table]
        )

    fitted = for_each(
        get_session(real.tables), dict.fromkeys(rule.table for rule in rules), fit_table
    ).values()
    return real.rewritten(
        [structure for structure, _ in fitted],
        {structure.table: df for structure, df in fitted},
    )
