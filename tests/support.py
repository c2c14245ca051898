"""Test helpers for comparing results against DuckDB and pure-Python reference implementations."""

from __future__ import annotations

import math
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas(
        date_as_object=False
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) or math.isnan(value) else ""
            for value in row
        ]
        return exact_values, [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-11, abs_tol=1e-11
        )
    return a == b and type(a) is type(b)


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a small floating-point tolerance."""
    actual = tuples(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(tuples(actual), tuples(expected))


def ks_distance(a, b) -> float:
    a = np.sort(np.asarray(a))
    b = np.sort(np.asarray(b))
    points = np.concatenate([a, b])
    return np.abs(
        np.searchsorted(a, points, "right") / len(a)
        - np.searchsorted(b, points, "right") / len(b)
    ).max()


def rank_correlation(a: pd.Series, b: pd.Series) -> float:
    non_null = a.notna() & b.notna()
    return float(np.corrcoef(a[non_null].rank(), b[non_null].rank())[0, 1])


def normalize_missing(table: pd.DataFrame, blanks: bool = True) -> pd.DataFrame:
    """Replace infinities, and optionally empty strings, with missing values."""
    return table.mask(table.isin([np.inf, -np.inf, *([""] if blanks else [])]))


def assert_similar_distributions(
    real: pd.DataFrame, synthetic: pd.DataFrame, columns, tolerance: float | None = None
) -> None:
    """Assert that synthetic values stay in the real domain and null rates, frequencies and CDFs are within tolerance."""
    for column in columns:
        real_values = real[column].dropna()
        synthetic_values = synthetic[column].dropna()
        threshold = tolerance or 0.03 + 2.5 / math.sqrt(max(1, len(synthetic_values)))
        assert (
            abs(len(real_values) / len(real) - len(synthetic_values) / len(synthetic))
            <= threshold
        ), f"null share of {column}"
        if synthetic_values.empty:
            continue
        if real_values.dtype in (object, bool):
            assert set(synthetic_values) <= set(
                real_values
            ), f"invented values in {column}"
            frequency_diffs = real_values.value_counts(normalize=True).sub(
                synthetic_values.value_counts(normalize=True), fill_value=0
            )
            assert (
                frequency_diffs.abs().max() <= threshold
            ), f"shares of {column}: {frequency_diffs.abs().max():.3f}"
        else:
            assert (
                real_values.min() <= synthetic_values.min()
                and synthetic_values.max() <= real_values.max()
            ), f"range of {column}"
            assert (
                ks_distance(real_values, synthetic_values) <= threshold
            ), f"distribution of {column}: {ks_distance(real_values, synthetic_values):.3f}"


def assert_referential_integrity(
    tables: dict[str, pd.DataFrame], foreign_keys, filled: bool = False
) -> None:
    """Assert that parent keys are non-null and unique, and that no foreign key is orphaned."""
    for fk in foreign_keys:
        parent_keys = tables[fk.parent_table][fk.parent_key]
        child_keys = tables[fk.child_table][fk.child_key]
        assert parent_keys.notna().all() and parent_keys.is_unique, fk.label
        assert (
            (child_keys if filled else child_keys.dropna()).isin(parent_keys).all()
        ), fk.label


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured_stages(spark):
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    spark_context, stage_metrics = spark._jsc.sc(), []

    def iter_stages():
        spark_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            spark_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield stage_metrics
    stage_metrics += takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    )
