"""Profiling statistics for columns and column sets. Each function scans a table once, regardless of column count."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.masks import format_pattern
from tabletwin.functions.sql import quoted, explode_records
from tabletwin.functions.values import as_text, get_type_family, type_name, nan_to_null
from tabletwin.operators.counting import (
    agreement_counts,
    distinct_counts,
    sketch_columns,
)
from tabletwin.operators.melting import (
    COLUMN_LABEL_SCHEMA,
    ColumnName,
    label_columns,
    melt,
)
from tabletwin.runtime import get_session, create_local_df, union_all, attach_labels
from tabletwin.schema import Tables


def comparable_columns(tables: Tables) -> list[ColumnName]:
    """Return every (table, column) whose values can be compared, excluding nested columns."""
    return [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if get_type_family(field.dataType)
    ]


def table_summary(tables: Tables) -> DataFrame:
    """Return each column's ordinal position, data type, row count and null ratio. NaN counts as null."""
    fields = [
        (table, ordinal, field)
        for table, df in tables.items()
        for ordinal, field in enumerate(df.schema, 1)
    ]
    counts_df = union_all(
        df.selectExpr(
            explode_records(
                {
                    "subject": subject,
                    "row_count": "count(*)",
                    "filled": f"count({nan_to_null(field)})",
                }
                for subject, (field_table, _, field) in enumerate(fields)
                if field_table == table
            )
        )
        for table, df in tables.items()
    )
    null_ratio = "bround(try_divide(row_count - filled, row_count), 4) AS null_ratio"
    return attach_labels(
        counts_df.selectExpr("subject", "row_count", null_ratio),
        [
            (table, field.name, ordinal, type_name(field.dataType))
            for table, ordinal, field in fields
        ],
        f"{COLUMN_LABEL_SCHEMA}, column_no int, data_type string",
    )


def column_stats(tables: Tables) -> DataFrame:
    """Return each column's row count, exact non-null distinct count and null count. NaN counts as null."""
    columns = comparable_columns(tables)
    counts_df = distinct_counts(
        tables, [(table, (column,)) for table, column in columns]
    ).selectExpr(
        "subject",
        "total_rows",
        "distinct_count - IF(null_rows > 0, 1, 0) AS distinct_count",
        "null_rows AS null_count",
    )
    return attach_labels(counts_df, columns, COLUMN_LABEL_SCHEMA).fillna(0)


def approx_column_stats(tables: Tables) -> DataFrame:
    """Return approximate distinct counts, with a ``possible_key`` flag lenient enough not to miss a candidate key."""
    rows = [
        (
            *column,
            row_count,
            nulls,
            distinct,
            row_count > 0 and nulls == 0 and distinct >= 0.9 * row_count - 2,
        )
        for column, (row_count, nulls, distinct) in sketch_columns(
            tables, comparable_columns(tables)
        ).items()
    ]
    stats_schema = "total_rows bigint, null_count bigint, distinct_estimate bigint, possible_key boolean"
    return create_local_df(
        get_session(tables), rows, f"{COLUMN_LABEL_SCHEMA}, {stats_schema}"
    )


def composite_stats(tables: Tables) -> DataFrame:
    """For each column pair in a table, count the rows, exact distinct value pairs and rows with a null in either."""
    columns = comparable_columns(tables)
    pairs = [
        (table, a, b)
        for (table, a), (other, b) in itertools.combinations(columns, 2)
        if table == other
    ]
    counts_df = distinct_counts(
        tables,
        [(table, (a, b)) for table, a, b in pairs],
        sketch_columns(tables, columns),
    )
    return attach_labels(
        counts_df, pairs, "table_name string, first_column string, second_column string"
    ).fillna(0)


def value_formats(tables: Tables, columns: Sequence[ColumnName]) -> DataFrame:
    """Return the row count, distinct count and share of non-null rows per column and format pattern, e.g. 'AAA-999'."""
    values = melt(tables, columns, value=as_text).dropna()
    non_null_counts = values.groupBy("subject").agg(F.expr("count(*) AS filled"))
    return (
        values.groupBy("subject", "value")
        .count()
        .groupBy("subject", format_pattern("value").alias("shape"))
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS distinct_values"))
        .join(F.broadcast(non_null_counts), "subject")
        .selectExpr(
            *label_columns(columns, "table_name", "column_name"),
            "shape",
            "row_count",
            "distinct_values",
            "row_count / filled AS share",
        )
    )


def column_dependencies(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Measure pairwise functional dependencies between each table's ``columns``, treating null as a regular value.

    ``strength`` is the fraction of rows that have the most frequent dependent value for their determinant.
    """
    pairs = [
        (table, *pair)
        for table, names in columns.items()
        for pair in itertools.combinations(names, 2)
    ]

    def cast_to_strings(table: str) -> DataFrame:
        df = tables[table]
        return df.selectExpr(
            *(
                f"{as_text(df.schema[column])} AS {quoted(column)}"
                for column in columns[table]
            )
        )

    string_tables = {
        table: cast_to_strings(table)
        for table in dict.fromkeys(table for table, _, _ in pairs)
    }
    sketches = sketch_columns(string_tables, comparable_columns(string_tables))
    directed_pairs = [
        *pairs,
        *((table, second, first) for table, first, second in pairs),
    ]
    return (
        agreement_counts(
            string_tables,
            [(table, (first, second)) for table, first, second in pairs],
            sketches,
        )
        .withColumn("subject", F.expr(f"int(subject) + IF(backwards, {len(pairs)}, 0)"))
        .selectExpr(
            *label_columns(directed_pairs, "table_name", "determinant", "dependent"),
            "rows - agreeing AS violating_rows",
            "agreeing / rows AS strength",
        )
    )
