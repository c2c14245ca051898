"""Detect text columns that would expose identifying real values in an export.

Synthetic text is sampled from real values, so anything the privacy rules don't mask reappears. The inferred rules
cover only keys and links, and two duplicate rows are enough for a key to go undetected.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import functions as F

from tabletwin.functions.values import as_primitive, get_type_family
from tabletwin.operators.cleaning import empty_string_to_null
from tabletwin.operators.inclusion import MIN_MATCH_RATIO, inclusion_ratios
from tabletwin.operators.masking import PrivacyRules
from tabletwin.operators.melting import melt
from tabletwin.runtime import run_concurrently, get_session
from tabletwin.schema import Tables

MIN_VALUE_FREQUENCY = 5
MAX_RARE_SHARE = Fraction(1, 10)
EXPOSURE_SCHEMA = (
    "table_name string, column_name string, masked boolean, filled_rows bigint, rare_rows bigint, "
    "identifying boolean, exposed boolean"
)


class ColumnExposure(NamedTuple):
    """Audit result for one text column. Contains none of the column's values."""

    table_name: str
    column_name: str
    masked: bool
    filled_rows: int
    rare_rows: int
    identifying: bool
    exposed: bool


def audit_exposure(
    tables: Tables, rules: PrivacyRules, min_match_ratio: float = MIN_MATCH_RATIO
) -> list[ColumnExposure]:
    """Audit every text column for exposure, treating empty strings as null.

    A row is rare if its value occurs in fewer than ``MIN_VALUE_FREQUENCY`` rows, and a column is high-risk if more
    than ``MAX_RARE_SHARE`` of its non-null rows are rare. A column is identifying if it is high-risk, or if a
    high-risk column in another table contains at least ``min_match_ratio`` of its distinct values. It is exposed
    if it is identifying and ``rules`` don't mask it.
    """
    tables = {table: empty_string_to_null(df) for table, df in tables.items()}
    columns = [
        (table, f.name)
        for table, df in tables.items()
        for f in df.schema
        if get_type_family(f.dataType) == "text"
    ]
    if not columns:
        return []
    melted = melt(tables, columns, value=lambda field: as_primitive(field)[1]).dropna()
    value_counts = melted.groupBy("subject", "value").count()
    column_stats = value_counts.groupBy("subject").agg(
        F.expr("sum(count)"),
        F.expr(f"sum(IF(count < {MIN_VALUE_FREQUENCY}, count, 0))"),
    )
    inclusions = inclusion_ratios(tables, columns).filter(
        F.col("match_ratio") >= min_match_ratio
    )
    stats_rows, inclusions = run_concurrently(
        get_session(tables), column_stats.collect, inclusions.collect
    )
    counts = dict.fromkeys(columns, (0, 0)) | {
        columns[subject]: (non_null, rare) for subject, non_null, rare in stats_rows
    }
    high_risk = {
        column
        for column, (non_null, rare) in counts.items()
        if rare > MAX_RARE_SHARE * non_null
    }
    contained_in_high_risk = {
        (row.child_table, row.child_key)
        for row in inclusions
        if (row.parent_table, row.parent_key) in high_risk
    }

    def audit_column(table: str, column: str) -> ColumnExposure:
        masked = column in rules.columns.get(table, ())
        identifying = (table, column) in high_risk | contained_in_high_risk
        return ColumnExposure(
            table,
            column,
            masked,
            *counts[table, column],
            identifying,
            identifying and not masked,
        )

    return [audit_column(*column) for column in columns]
