"""Discover and validate rules between numeric columns, such as fee <= amount or a total that is a sum or product.

A table with k numeric columns has about k^3 candidate rules, nearly all of which fail within the first few rows.
Each task therefore prunes a rule at its first violation and evaluates only the remaining rules on later rows. A rule
holds if no task finds a violation. Input rows are never shuffled, and the collected result is bounded by the schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tabletwin.functions.values import as_number
from tabletwin.operators.order_rules import RuleCheck
from tabletwin.runtime import for_each, get_session
from tabletwin.schema import Tables

AT_MOST = "at most"
SUM = "sum"
PRODUCT = "product"
MAX_DECIMAL_PLACES = 6
# Require a minimum support, since a small number of rows can satisfy many rules by chance.
MIN_SUPPORTING_ROWS = 20
# Relative error tolerances for double and float arithmetic.
DOUBLE_ERROR, FLOAT_ERROR = 1e-13, 1e-6
CELLS_PER_STEP = 1 << 20


class NumberRule(NamedTuple):
    """A constraint on ``table``: ``column`` is at most its operand, or equals the sum or product of its operands.

    A sum or product may be rounded to ``decimals``. The rule applies only to rows where all its columns are
    non-null; NaN and infinite values are treated as null.
    """

    table: str
    column: str
    kind: str
    operands: tuple[str, ...]
    decimals: int | None = None

    @property
    def label(self) -> str:
        comparison, operator = {
            AT_MOST: ("<=", ""),
            SUM: ("=", " + "),
            PRODUCT: ("=", " * "),
        }[self.kind]
        return f"{self.column} {comparison} {operator.join(self.operands)}"


def round_sql(expr: str, decimals: int | None) -> str:
    """Return SQL that rounds a double to ``decimals`` places, or leaves it unchanged if ``decimals`` is None."""
    return (
        f"({expr})"
        if decimals is None
        else f"(rint(({expr}) * 1e{decimals}D) / 1e{decimals}D + 0D)"
    )


def infer_decimal_places(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, int | None]:
    """Return the number of decimal places each column needs, or None if it exceeds ``MAX_DECIMAL_PLACES``."""

    def scale_sql(expr: str) -> str:
        cases = " ".join(
            f"WHEN {round_sql(expr, n)} = {expr} THEN {n}"
            for n in range(MAX_DECIMAL_PLACES + 1)
        )
        return f"nullif(max(CASE WHEN {expr} IS NULL THEN 0 {cases} ELSE {MAX_DECIMAL_PLACES + 1} END), {MAX_DECIMAL_PLACES + 1})"

    return dict(
        zip(
            columns,
            df.selectExpr(
                *(scale_sql(as_number(df.schema[column])) for column in columns)
            ).first(),
        )
    )


class _VectorizedRules(NamedTuple):
    """Rules stored as parallel arrays, with columns referenced by their index among the table's numeric columns."""

    result: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kind: np.ndarray
    rounding: np.ndarray
    error: np.ndarray

    def counts(self, rule_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Count the non-null, violating and supporting rows for each rule in ``rule_ids``.

        Trivial matches (adding 0, or multiplying by 0 or 1) do not count as support.
        """
        result, left, right = (values[:, indices[rule_ids]] for indices in self[:3])
        kind, rounding, error = (field[rule_ids] for field in self[3:])
        with np.errstate(over="ignore", invalid="ignore"):
            expected = np.where(kind == SUM, left + right, left * right)
            magnitude = np.where(
                kind == SUM, np.maximum(abs(left), abs(right)), abs(result)
            )
            violating = np.where(
                kind == AT_MOST,
                result > left,
                abs(result - expected) > rounding + error * magnitude,
            )
        non_null = ~(np.isnan(result) | np.isnan(left) | np.isnan(right))
        supporting = non_null & (
            (kind == AT_MOST) | (result != 0) & (result != left) & (result != right)
        )
        return np.stack(
            [non_null.sum(axis=0), violating.sum(axis=0), supporting.sum(axis=0)]
        )


def _evaluate_rules(
    df: DataFrame, rules: Sequence[NumberRule], early_stop: bool
) -> list[tuple[int, int, int]]:
    """Return :meth:`_VectorizedRules.counts` for each rule. With ``early_stop``, violated rules have partial counts."""
    columns = sorted(
        {column for rule in rules for column in (rule.column, *rule.operands)}
    )
    indices = {column: i for i, column in enumerate(columns)}
    floats = {column for column in columns if df.schema[column].dataType == FloatType()}

    def encode_rule(rule: NumberRule) -> tuple:
        names = rule.column, rule.operands[0], rule.operands[-1]
        rounding = 0 if rule.decimals is None else 0.5 / 10**rule.decimals
        return (
            *map(indices.get, names),
            rule.kind,
            rounding,
            DOUBLE_ERROR if floats.isdisjoint(names) else FLOAT_ERROR,
        )

    vectorized_rules = _VectorizedRules(*map(np.array, zip(*map(encode_rule, rules))))
    num_rules = len(rules)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, num_rules), np.int64)
        active_ids = np.arange(num_rules)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            while len(values) and len(active_ids):
                chunk, values = np.split(
                    values, [max(1, CELLS_PER_STEP // len(active_ids))]
                )
                counts[:, active_ids] += vectorized_rules.counts(active_ids, chunk)
                active_ids = (
                    active_ids[counts[1, active_ids] == 0] if early_stop else active_ids
                )
        yield pa.record_batch(
            [np.arange(num_rules), *counts], ["rule", "rows", "broken", "witnesses"]
        )

    numeric_df = df.selectExpr(
        *(
            f"{as_number(df.schema[column])} AS number_{i}"
            for column, i in indices.items()
        )
    )
    task_counts = numeric_df.mapInArrow(
        evaluate_partition, "rule bigint, rows bigint, broken bigint, witnesses bigint"
    )
    totals = task_counts.groupBy("rule").agg(
        *map(F.sum, ("rows", "broken", "witnesses"))
    )
    counts_by_rule = {row.rule: row[1:] for row in totals.collect()}
    return [counts_by_rule.get(rule_id, (0, 0, 0)) for rule_id in range(num_rules)]


def check_number_rules(
    tables: Tables, rules: Sequence[NumberRule]
) -> dict[NumberRule, RuleCheck]:
    """Count the rows that violate each rule, in one scan per table."""

    def check_table(table: str) -> dict[NumberRule, RuleCheck]:
        table_rules = [rule for rule in rules if rule.table == table]
        return {
            rule: RuleCheck(*counts[:2])
            for rule, counts in zip(
                table_rules, _evaluate_rules(tables[table], table_rules, False)
            )
        }

    results = for_each(
        get_session(tables), dict.fromkeys(rule.table for rule in rules), check_table
    )
    return {rule: results[rule.table][rule] for rule in rules}


def discover_number_rules(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> dict[NumberRule, RuleCheck]:
    """Find the rules that hold between each table's numeric ``columns``.

    A rule must have no violations and be supported by at least ``MIN_SUPPORTING_ROWS`` rows.
    """

    def discover_rules(table: str) -> dict[NumberRule, RuleCheck]:
        df, names = tables[table], columns[table]
        decimals = infer_decimal_places(df, names) if len(names) > 2 else {}
        candidates = [
            NumberRule(table, smaller, AT_MOST, (larger,))
            for smaller, larger in permutations(names, 2)
        ]
        candidates += [
            NumberRule(table, result, kind, operands, decimals[result])
            for kind in (PRODUCT, SUM)
            for result in names
            for operands in combinations(names, 2)
            if result not in operands
        ]
        return {
            rule: RuleCheck(rows, violations)
            for rule, (rows, violations, support) in zip(
                candidates, _evaluate_rules(df, candidates, True)
            )
            if not violations and support >= MIN_SUPPORTING_ROWS
        }

    results = for_each(
        get_session(tables),
        (table for table in columns if len(columns[table]) > 1),
        discover_rules,
    )
    return {
        rule: check
        for table_checks in results.values()
        for rule, check in table_checks.items()
    }
