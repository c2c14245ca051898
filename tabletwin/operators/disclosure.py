"""Disclosure checks: detect real values and rows that reappear in synthetic data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_text, hash_long_text, nan_to_null
from tabletwin.operators.fidelity import counts_by_side
from tabletwin.operators.melting import ColumnName, label_columns, melt
from tabletwin.operators.skew import lookup
from tabletwin.runtime import materialize_by_column
from tabletwin.schema import Tables


def find_leaked_values(
    real: Tables, synthetic: Tables, columns: Sequence[ColumnName]
) -> DataFrame:
    """Return each column's non-empty values that appear in both the real and the synthetic data.

    ``singles_out`` is true if the value occurs in exactly one real row.
    """
    counts = counts_by_side(
        *(
            melt(side, columns, value=as_text).filter("value != ''")
            for side in (real, synthetic)
        )
    )
    return counts.filter("real > 0 AND synthetic > 0").selectExpr(
        *label_columns(columns, "table_name", "column_name"),
        "value AS leaked_value",
        "real AS real_rows",
        "synthetic AS synthetic_rows",
        "real = 1 AS singles_out",
    )


def find_copied_rows(
    real: DataFrame, synthetic: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Find synthetic rows that match a real row on all ``columns``, using null-safe equality.

    Returns each row's ``synthetic_key``, the number of matching ``real_rows`` and the smallest ``real_key``.
    """

    def build_content_sql(df: DataFrame) -> str:
        field_exprs = []
        for column in columns:
            field = df.schema[column]
            same_type = (
                real.schema[column].dataType == synthetic.schema[column].dataType
            )
            keep_type = same_type and not isinstance(field.dataType, StringType)
            field_exprs.append(
                f"{nan_to_null(field) if keep_type else hash_long_text(as_text(field))} AS {quoted(column)}"
            )
        return f"struct({', '.join(field_exprs)}) AS content"

    real_hashed, synthetic_hashed = (
        df.selectExpr(build_content_sql(df), f"{quoted(key)} AS key").withColumn(
            "digest", F.xxhash64("content")
        )
        for df in (real, synthetic)
    )
    # Shuffle only the digests for the full dataset, then compare the few rows with matching digests in full.
    shared_digests = counts_by_side(
        real_hashed.select("digest"), synthetic_hashed.select("digest")
    ).filter("real > 0 AND synthetic > 0")
    shared_digests = materialize_by_column(shared_digests.select("digest"))
    real_hashed, synthetic_hashed = (
        lookup(side, shared_digests, "digest", "left_semi")
        for side in (real_hashed, synthetic_hashed)
    )
    originals = real_hashed.groupBy("content").agg(
        F.expr("count(*) AS real_rows"), F.expr("min(key) AS real_key")
    )
    copies = lookup(synthetic_hashed, originals, "content", "inner")
    return copies.selectExpr("key AS synthetic_key", "real_rows", "real_key")
