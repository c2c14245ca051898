"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def is_finite_vector(vector: Column) -> Column:
    """Return a boolean column that is false if the vector is null or has a null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))
