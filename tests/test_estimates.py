"""Tests that sketches stay within their error bounds and classifiers beat the best single feature on held-out rows."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tabletwin.jobs import discovery, profiling, training
from tabletwin.jobs.datasets import STAR_TABLES
from tabletwin.operators.inclusion import approx_inclusion_ratios
from tabletwin.operators.profiling import approx_column_stats
from tabletwin.operators.relationships import find_hot_foreign_keys
from tests.support import normalize_missing, frame, read_pandas_table, tuples


def test_approx_distinct_counts(spark, any_data_dir):
    estimates = tuples(profiling.approx_column_stats(spark, any_data_dir))
    assert len(estimates) == 51
    for table, column, row_count, null_count, estimate, is_candidate_key in estimates:
        values = read_pandas_table(any_data_dir, table)[column]
        assert (row_count, null_count) == (len(values), values.isna().sum())
        assert estimate == pytest.approx(values.nunique(), rel=0.03)
        assert is_candidate_key == (
            row_count > 0 and null_count == 0 and estimate >= 0.9 * row_count - 2
        )


def test_approx_inclusion_ratios(spark, any_data_dir):
    distinct_values = {
        (table, name): set(read_pandas_table(any_data_dir, table)[name].dropna())
        for table in [*STAR_TABLES, "events"]
        for name, dtype in spark.read.parquet(f"{any_data_dir}/{table}.parquet").dtypes
        if dtype in ("int", "bigint")
    }
    non_empty = {column: values for column, values in distinct_values.items() if values}
    expected = {
        (*c, *p): len(non_empty[c] & non_empty[p]) / len(non_empty[c])
        for c in non_empty
        for p in non_empty
        if c[0] != p[0]
    }
    actual = tuples(discovery.approx_inclusion_ratios(spark, any_data_dir))
    assert {row[:4]: row[4] for row in actual} == pytest.approx(expected, abs=0.03)
    assert all(is_candidate == (ratio >= 0.85) for *_, ratio, is_candidate in actual)


def test_approx_percentile_ranks(spark, any_data_dir):
    grids = frame(training.approx_numeric_marginals(spark, any_data_dir)).sort_values(
        "percent"
    )
    assert len(grids) == (707 if len(read_pandas_table(any_data_dir, "orders")) else 0)
    for (table, column), grid in grids.groupby(["table_name", "column_name"]):
        values = np.sort(
            normalize_missing(read_pandas_table(any_data_dir, table))[column].dropna()
        )
        quantiles = grid["quantile"].to_numpy()
        assert (
            (grid.value_count == len(values)).all()
            and np.isin(quantiles, values).all()
            and (np.diff(quantiles) >= 0).all()
        )
        assert (quantiles[0], quantiles[-1]) == (values[0], values[-1])
        assert (
            np.searchsorted(values, quantiles)
            <= (grid.percent / 100 + 0.001) * len(values) + 1
        ).all()
        assert (
            np.searchsorted(values, quantiles, "right")
            >= (grid.percent / 100 - 0.001) * len(values) - 1
        ).all()


def test_hot_foreign_keys(spark, any_data_dir):
    expected = set()
    for table in ("recon_items", "copy_items"):
        for column in ("account_number", "exception_id"):
            counts = read_pandas_table(any_data_dir, table)[column].value_counts()
            expected |= {
                (table, column, key, n, counts.sum())
                for key, n in counts.items()
                if 100 * n >= counts.sum()
            }
    assert (
        set(tuples(profiling.approx_hot_foreign_keys(spark, any_data_dir))) == expected
    )


def test_estimates_stay_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    tables = {
        "big": spark.range(600_000).selectExpr("IF(id % 100 = 0, -1, id) AS n"),
        "half_in": spark.range(300_000, 900_000).toDF("n"),
        "tiny": spark.range(1, 11).toDF("n"),
    }
    estimates = (
        frame(approx_column_stats(tables))
        .set_index("table_name")
        .distinct_estimate.to_dict()
    )
    assert estimates == pytest.approx(
        {"big": 594_001, "half_in": 600_000, "tiny": 10}, rel=0.03
    )
    ratios = {
        (c, p): ratio
        for c, _, p, _, ratio in tuples(
            approx_inclusion_ratios(tables, [(t, "n") for t in tables])
        )
    }
    overlapping = {
        ("big", "half_in"): 0.5,
        ("half_in", "big"): 0.495,
        ("tiny", "big"): 1,
    }
    assert ratios == pytest.approx(dict.fromkeys(ratios, 0) | overlapping, abs=0.03)
    ((_, _, key, estimate, row_count),) = tuples(
        find_hot_foreign_keys(tables, [("big", "n"), ("half_in", "n")])
    )
    assert (key, row_count) == ("-1", 600_000) and 6_000 <= estimate <= 6_180


def weighted_auc(labels, scores, weights=1.0):
    labels = np.asarray(labels, bool)
    weights = np.asarray(weights)
    weights_df = pd.DataFrame(
        {"positive": weights * labels, "negative": weights * ~labels}
    )
    by_score = weights_df.groupby(pd.Series(scores).fillna(-np.inf).to_numpy()).sum()
    return (
        by_score.positive
        @ (by_score.negative.cumsum() - by_score.negative / 2)
        / by_score.sum().prod()
    )


def key_weighted_auc(df, score_column):
    """Compute the AUC, weighting rows so that each (side, item_id) group has a total weight of 1."""
    return weighted_auc(
        df.side == "synthetic",
        df[score_column],
        1 / df.groupby(["side", "item_id"]).side.transform("size"),
    )
