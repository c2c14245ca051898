"""Normalize missing values. These transformations are stateless, so they also work on streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import finite


def empty_string_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null. Whitespace and placeholders such as 'NA' are left unchanged."""
    columns = [
        (quoted(field.name), isinstance(field.dataType, StringType))
        for field in df.schema
    ]
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if is_string else name
            for name, is_string in columns
        )
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.selectExpr(
        *(f"{finite(field)} AS {quoted(field.name)}" for field in df.schema)
    )
