"""Tests that synthesis preserves the per-parent mean and spread, even when few parents have multiple child rows."""

import math

import numpy as np
import pytest

from tabletwin.schema import Link
from tests.support import frame, ks_distance, rank_correlation
from tests.test_model import synthesize, table

LINK = Link("child", "parent", "parent", "id")
NUM_PARENTS = 10_000


def compute_parent_child_stats(tables):
    by_parent = tables["child"].groupby("parent").value
    stats = (
        tables["parent"]
        .set_index("id")
        .assign(children=by_parent.size(), centre=by_parent.mean())
    )
    return stats.assign(
        spread=by_parent.std(ddof=0).filter(by_parent.count() > 1)
    ).fillna({"children": 0})


def within_parent_correlation(child_df):
    residuals = child_df[["value", "twin"]] - child_df.groupby("parent")[
        ["value", "twin"]
    ].transform("mean")
    return residuals.corr().iloc[0, 1]


def build_real_and_synthetic(spark, level, parent_ids, **columns):
    tables = {
        "parent": table(spark, id=range(len(level)), level=level),
        "child": table(spark, parent=parent_ids, **columns),
    }
    return {name: frame(df) for name, df in tables.items()}, synthesize(
        tables, {}, [LINK], "hierarchical", scale=3
    )


def assert_similar_stats(real, synthetic, slack):
    real = compute_parent_child_stats(real)
    synthetic = compute_parent_child_stats(synthetic)
    assert len(synthetic) == 3 * len(real)
    for stat in real:
        tolerance = slack + 2 / math.sqrt(real[stat].count())
        assert (
            ks_distance(real[stat].dropna(), synthetic[stat].dropna()) <= tolerance
        ), stat
        expected = rank_correlation(real.level, real[stat])
        assert rank_correlation(synthetic.level, synthetic[stat]) == pytest.approx(
            expected, abs=tolerance
        ), stat


@pytest.mark.parametrize("only_children", [0.5, 0.88, 0.91, 0.99])
def test_preserves_low_within_parent_variance_with_many_single_child_parents(
    spark, only_children
):
    rng = np.random.default_rng(1)
    level = rng.normal(size=NUM_PARENTS)
    parent_ids = np.repeat(
        np.arange(NUM_PARENTS), np.where(rng.random(NUM_PARENTS) < only_children, 1, 20)
    )
    parent_means = 60 * level + 80 * rng.normal(size=NUM_PARENTS)
    noise = 20 * rng.normal(size=(2, len(parent_ids)))
    correlated_values = parent_means[parent_ids] - 0.8 * noise[0] + 0.6 * noise[1]
    real, synthetic = build_real_and_synthetic(
        spark,
        level,
        parent_ids,
        value=parent_means[parent_ids] + noise[0],
        twin=correlated_values,
    )
    assert_similar_stats(real, synthetic, slack=0.04)
    assert within_parent_correlation(synthetic["child"]) == pytest.approx(
        within_parent_correlation(real["child"]), abs=0.2
    )


def test_spread_scales_with_child_count_despite_nulls_and_orphans(spark):
    rng = np.random.default_rng(2)
    level = rng.normal(size=NUM_PARENTS)
    child_counts = np.where(
        rng.random(NUM_PARENTS) < 0.93,
        rng.integers(0, 2, NUM_PARENTS),
        rng.integers(3, 40, NUM_PARENTS),
    )
    parent_ids = np.repeat(np.arange(NUM_PARENTS), child_counts)
    value = 100 * rng.normal(size=NUM_PARENTS)[parent_ids] + (
        5 + child_counts[parent_ids]
    ) * rng.normal(size=len(parent_ids))
    (
        value[rng.random(len(parent_ids)) < 0.1],
        parent_ids[rng.random(len(parent_ids)) < 0.03],
    ) = (np.nan, -1)
    assert_similar_stats(
        *build_real_and_synthetic(spark, level, parent_ids, value=value), slack=0.06
    )


def test_preserves_parent_child_correlation_with_one_child_per_parent(spark):
    level, noise = np.random.default_rng(3).normal(size=(2, 3_000))
    real, synthetic = (
        compute_parent_child_stats(tables)
        for tables in build_real_and_synthetic(
            spark, level, np.arange(3_000), value=level + noise
        )
    )
    assert ks_distance(real.centre, synthetic.centre) < 0.02
    expected = rank_correlation(real.level, real.centre)
    assert rank_correlation(synthetic.level, synthetic.centre) == pytest.approx(
        expected, abs=0.04
    )
