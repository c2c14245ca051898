"""Redact sensitive values from logs and detect values that remain after redaction."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted, string_array
from tabletwin.functions.text import redact
from tabletwin.functions.values import as_text
from tabletwin.operators.melting import ColumnName, melt
from tabletwin.operators.skew import lookup
from tabletwin.runtime import materialize, spread
from tabletwin.schema import Tables

TOKEN_PATTERN = "[A-Za-z0-9-]+"


def redact_messages(
    logs_df: DataFrame, message_col: str, field_names: Iterable[str]
) -> DataFrame:
    """Replace ``message_col`` with its redacted text and add a boolean ``changed`` column."""
    redacted_df = logs_df.withColumn(
        "_redacted", redact(quoted(message_col), field_names)
    )
    is_changed = F.expr(f"NOT (_redacted <=> {quoted(message_col)})")
    return redacted_df.withColumns(
        {message_col: F.col("_redacted"), "changed": is_changed}
    ).drop("_redacted")


def find_log_leaks(
    logs_df: DataFrame,
    log_id_col: str,
    message_col: str,
    tables: Tables,
    key_columns: Sequence[ColumnName],
) -> DataFrame:
    """Find values of ``key_columns`` that still appear as tokens in a message after redaction by column name.

    Rows with the same ``log_id_col`` value are treated as duplicates. Returns ``key_column``, ``key_value`` and the
    number of ``occurrences`` per message.
    """
    key_names = [column for _, column in key_columns]
    key_values_df = melt(tables, key_columns, key_value=as_text)
    min_length, max_length = key_values_df.selectExpr(
        "min(length(key_value))", "max(length(key_value))"
    ).first()
    tokens = F.regexp_extract_all(
        redact(quoted(message_col), key_names), F.lit(TOKEN_PATTERN), 0
    )
    tokens_df = spread(logs_df).select(
        quoted(log_id_col), F.posexplode(tokens).alias("place", "key_value")
    )
    tokens_df = materialize(
        tokens_df.filter(
            F.length("key_value").between(F.lit(min_length), F.lit(max_length))
        )
    )
    lookup_df = key_values_df.groupBy("key_value").agg(
        F.expr("bit_or(shiftleft(1L, subject)) AS holders")
    )
    column_indices_expr = f"filter(sequence(0, {len(key_columns) - 1}), subject -> getbit(holders, subject) = 1)"
    return (
        lookup(tokens_df, lookup_df, "key_value", "inner")
        .groupBy(quoted(log_id_col), "key_value", "holders")
        .agg(F.expr("count(DISTINCT place) AS occurrences"))
        .withColumn("subject", F.expr(f"explode({column_indices_expr})"))
        .selectExpr(
            quoted(log_id_col),
            f"{string_array(key_names)}[subject] AS key_column",
            "key_value",
            "occurrences",
        )
    )
