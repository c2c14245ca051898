"""Discover and validate ordering constraints between time columns, such as booking date <= arrival date."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabletwin.functions.values import as_micros
from tabletwin.runtime import for_each, get_session
from tabletwin.schema import Tables


class OrderRule(NamedTuple):
    """A constraint on ``table``: ``earlier <= later`` wherever both are non-null. Dates are compared as midnight."""

    table: str
    earlier: str
    later: str

    @property
    def label(self) -> str:
        return f"{self.table}: {self.earlier} <= {self.later}"


class RuleCheck(NamedTuple):
    """A rule's result: ``rows`` counts the rows where its columns are non-null, ``broken`` counts the violations."""

    rows: int
    broken: int

    @property
    def holds(self) -> bool:
        """Whether the rule applies to at least one row and has no violations."""
        return self.rows > 0 and not self.broken


def _check_table_rules(
    df: DataFrame, rules: Sequence[OrderRule]
) -> dict[OrderRule, RuleCheck]:
    violation_exprs = (
        f"{as_micros(df.schema[rule.earlier])} > {as_micros(df.schema[rule.later])}"
        for rule in rules
    )
    counts = df.selectExpr(
        *(f"array(count({expr}), count_if({expr}))" for expr in violation_exprs)
    ).first()
    return {rule: RuleCheck(*rule_counts) for rule, rule_counts in zip(rules, counts)}


def check_order_rules(
    tables: Tables, rules: Sequence[OrderRule]
) -> dict[OrderRule, RuleCheck]:
    """Check all ``rules`` against every row, in one scan per table and without shuffling input rows."""
    by_table = {
        table: [rule for rule in rules if rule.table == table] for table, _, _ in rules
    }
    results = for_each(
        get_session(tables),
        by_table,
        lambda table: _check_table_rules(tables[table], by_table[table]),
    )
    return {rule: results[rule.table][rule] for rule in rules}


def candidate_order_rules(columns: Mapping[str, Sequence[str]]) -> list[OrderRule]:
    """Return a candidate rule for every ordered pair of each table's time ``columns``."""
    return [
        OrderRule(table, *pair)
        for table in columns
        for pair in itertools.permutations(columns[table], 2)
    ]


def discover_order_rules(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> list[OrderRule]:
    """Find the ordering rules that hold between each table's time ``columns``."""
    return [
        rule
        for rule, check in check_order_rules(
            tables, candidate_order_rules(columns)
        ).items()
        if check.holds
    ]
