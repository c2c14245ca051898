"""Unpivot wide tables to long format, so any number of columns can be processed in one scan and one shuffle.

The ``subject`` column identifies each value's source column by its index in the caller's column list.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tabletwin.functions.sql import quoted, explode_records, string_array
from tabletwin.functions.values import as_primitive
from tabletwin.runtime import spread, union_all
from tabletwin.schema import Tables

ColumnName = tuple[str, str]
ColumnSet = tuple[str, tuple[str, ...]]
COLUMN_LABEL_SCHEMA = "table_name string, column_name string"
SMALL_SET_COUNT = 8


def label_columns(labels: Sequence[Sequence[str]], *names: str) -> list[str]:
    """Return one SQL expression per name that maps ``subject`` to its string label without a join."""
    return [
        f"{string_array(label[i] for label in labels)}[subject] AS {name}"
        for i, name in enumerate(names)
    ]


def melt_sets(
    tables: Tables, column_sets: Sequence[ColumnSet], **values: Callable[..., str]
) -> DataFrame:
    """Unpivot to one row per input row and column set.

    Each function in ``values`` builds the SQL for an output column from the set's fields.
    """

    def build_record(subject: int, fields: list[StructField]) -> dict[str, object]:
        return {
            "subject": subject,
            **{name: to_sql(*fields) for name, to_sql in values.items()},
        }

    by_table: dict[str, list[dict[str, object]]] = {}
    for subject, (table, columns) in enumerate(column_sets):
        by_table.setdefault(table, []).append(
            build_record(subject, [tables[table].schema[name] for name in columns])
        )
    return union_all(
        tables[table].selectExpr(explode_records(records))
        for table, records in by_table.items()
    )


def melt(
    tables: Tables,
    columns: Sequence[ColumnName],
    **values: Callable[[StructField], str],
) -> DataFrame:
    """Unpivot to one row per input row and column.

    Each function in ``values`` builds the SQL for an output column from the source field.
    """
    return melt_sets(
        tables, [(table, (column,)) for table, column in columns], **values
    )


def melt_tuples(df: DataFrame, column_sets: Mapping[int, Sequence[str]]) -> DataFrame:
    """Unpivot to one row per input row and subject in ``column_sets``, with a ``has_null`` flag.

    A subject's output rows are equal if and only if their value tuples are. Values keep their binary representation
    in typed slots such as ``bigint_1``. The column sets are encoded as index data rather than as expressions, so the
    generated code stays small even for thousands of sets.
    """
    exprs_by_type: dict[str, list[str]] = {}
    positions: dict[str, tuple[str, int]] = {}
    for column in dict.fromkeys(
        column for columns in column_sets.values() for column in columns
    ):
        dtype, expr = as_primitive(df.schema[column])
        positions[column] = dtype, len(exprs_by_type.setdefault(dtype, []))
        exprs_by_type[dtype].append(expr)

    selectors, slots = [], {}
    for subject, columns in column_sets.items():
        selector = {"subject": subject}
        type_counts = Counter()
        for dtype, index in (positions[column] for column in columns):
            type_counts[dtype] += 1
            slot = f"{dtype}_{type_counts[dtype]}"
            selector[slot], slots[slot] = index, f"get({dtype}s, {slot})"
        selectors.append(selector)

    selector_schema = ", ".join(f"{name}: int" for name in ["subject", *slots])
    has_null = " OR ".join(
        f"({slot} IS NOT NULL AND {expr} IS NULL)" for slot, expr in slots.items()
    )
    projected_df = df.select(*map(quoted, positions))
    return (
        (spread(projected_df) if len(column_sets) > SMALL_SET_COUNT else projected_df)
        .selectExpr(
            *(
                f"array({', '.join(exprs)}) AS {dtype}s"
                for dtype, exprs in exprs_by_type.items()
            )
        )
        .selectExpr(
            "*",
            f"inline(from_json('{json.dumps(selectors)}', 'array<struct<{selector_schema}>>'))",
        )
        .selectExpr(
            "subject",
            f"{has_null} AS has_null",
            *(f"{expr} AS {slot}" for slot, expr in slots.items()),
        )
    )
