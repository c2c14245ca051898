"""Tests that synthetic datasets preserve keys, referential integrity and distributions."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tabletwin.jobs import sampling, training
from tabletwin.jobs.datasets import STAR_TABLES, STAR_LINKS
from tests.support import (
    assert_referential_integrity,
    assert_similar_distributions,
    normalize_missing,
    frame,
    ks_distance,
    rank_correlation,
    read_pandas_table,
    tuples,
)


@pytest.fixture(
    params=[
        "awkward_data_dir",
        pytest.param("larger_data_dir", marks=pytest.mark.thorough),
    ],
    ids=["awkward", "plain"],
)
def folder(request):
    return request.getfixturevalue(request.param)


def load_real_and_synthetic(data_dir, synthetic_rows, table_names):
    real = {
        table: normalize_missing(read_pandas_table(data_dir, table))
        for table in table_names
    }
    return real, {
        table: synthetic_rows.loc[
            synthetic_rows.table_name == table, real[table].columns
        ]
        for table in table_names
    }


def sampling_tolerance(sample_size):
    return 0.03 + 2.5 / math.sqrt(sample_size)


def compute_parent_child_stats(tables):
    exceptions = tables["recon_exceptions"]
    items = tables["recon_items"]
    child_counts = exceptions.exception_id.map(
        items.exception_id.value_counts()
    ).fillna(0)
    joined = items.merge(exceptions, on="exception_id")
    correlations = rank_correlation(
        exceptions.exposure, child_counts
    ), rank_correlation(joined.exposure, joined.amount)
    ratios = (
        child_counts.mean(),
        items.item_id.isin(tables["recon_matches"].item_id).mean(),
    )
    return np.array(correlations), np.array(ratios)


def test_star_schema(spark, folder):
    real, synthetic = load_real_and_synthetic(
        folder, frame(sampling.generate_star_schema(spark, folder)), STAR_TABLES
    )
    assert_referential_integrity(synthetic, STAR_LINKS, filled=True)
    assert all(
        len(synthetic[table]) == 2 * len(real[table]) for table in ("region", "part")
    )
    for table in STAR_TABLES:
        columns = [column for column in real[table] if not column.endswith("key")]
        assert_similar_distributions(
            normalize_missing(read_pandas_table(folder, table), blanks=False),
            synthetic[table],
            columns,
        )
    for child, foreign_key, _, _ in [STAR_LINKS[0], *STAR_LINKS[3:]]:
        real_counts = real[child][foreign_key].value_counts()
        synthetic_counts = synthetic[child][foreign_key].value_counts()
        assert set(synthetic_counts) <= set(real_counts) and ks_distance(
            real_counts, synthetic_counts
        ) <= sampling_tolerance(len(synthetic_counts))


def test_sampled_table_preserves_distributions_and_correlations(spark, folder):
    real = normalize_missing(read_pandas_table(folder, "recon_items"), blanks=False)
    synthetic = frame(sampling.sample_table(spark, folder))
    assert len(synthetic) == len(real) // 2 == synthetic.item_id.nunique()
    assert_similar_distributions(real, synthetic, training.ITEM_MEASURES)
    for a, b in [("quantity", "amount"), ("quantity", "fee"), ("amount", "fee")]:
        expected = rank_correlation(real[a], real[b])
        assert rank_correlation(synthetic[a], synthetic[b]) == pytest.approx(
            expected, abs=sampling_tolerance(len(synthetic[[a, b]].dropna()))
        )


def test_paired_categories_preserve_real_combinations(spark, folder):
    real = normalize_missing(read_pandas_table(folder, "recon_accounts"), blanks=False)
    synthetic = frame(sampling.sample_paired_categories(spark, folder))
    for df in (real, synthetic):
        df["pair"] = [
            repr(pair)
            for pair in zip(
                df.line_of_business_name.fillna(0), df.line_of_business_code.fillna(0)
            )
        ]
    assert len(synthetic) == 3 * len(real) == synthetic.account_number.nunique()
    assert synthetic.client.nunique() >= 0.8 * real.client.nunique()
    assert_similar_distributions(real, synthetic, ["pair", "client", "credit_limit"])


def test_child_counts_are_sampled_from_real_distribution(spark, folder):
    sampled = frame(sampling.sample_child_counts(spark, folder))
    real_counts = read_pandas_table(folder, "recon_items").exception_id.value_counts()
    assert sorted(sampled.exception_id) == sorted(
        set(read_pandas_table(folder, "copy_exceptions").exception_id)
    )
    assert set(sampled.child_count) <= set(real_counts) and ks_distance(
        real_counts, sampled.child_count
    ) <= 2.5 / math.sqrt(len(sampled))


def test_second_parent_assignment_preserves_key_skew(spark, folder):
    assigned = frame(sampling.assign_second_parent(spark, folder))
    parent_keys = set(read_pandas_table(folder, "recon_accounts").account_number)
    matched_keys = read_pandas_table(folder, "recon_items").account_number.loc[
        lambda column: column.isin(parent_keys)
    ]
    assert sorted(assigned.child_id) == list(range(1, len(matched_keys) + 1))
    assert assigned.parent_id.between(1, len(parent_keys)).all()
    assert assigned.parent_id.value_counts().to_numpy() == pytest.approx(
        matched_keys.value_counts().to_numpy(), rel=0.03
    )
    assert abs(
        rank_correlation(assigned.child_id, assigned.parent_id)
    ) <= 3 / math.sqrt(len(matched_keys))


def test_shared_key_child_has_at_most_one_row_per_parent(spark, folder):
    synthetic = frame(sampling.generate_shared_key_child(spark, folder))
    real = read_pandas_table(folder, "recon_matches")
    parent_ids, real_item_ids = (
        set(read_pandas_table(folder, table).item_id)
        for table in ("copy_items", "recon_items")
    )
    assert synthetic.item_id.is_unique and set(synthetic.item_id) <= parent_ids
    assert len(synthetic) == len(parent_ids) * len(
        real_item_ids & set(real.item_id)
    ) // len(real_item_ids)
    assert_similar_distributions(real, synthetic, ["match_type", "matched_date"])


def test_composite_key_has_sequential_line_numbers_per_order(spark, folder):
    synthetic = frame(sampling.generate_composite_key_child(spark, folder))
    real = normalize_missing(read_pandas_table(folder, "lineitem"), False)
    line_stats = synthetic.groupby("l_orderkey").l_linenumber.agg(
        ["min", "max", "size", "nunique"]
    )
    assert set(line_stats.index) == set(read_pandas_table(folder, "orders").o_orderkey)
    assert (line_stats["min"] == 1).all()
    assert (line_stats["max"] == line_stats["size"]).all() and (
        line_stats["max"] == line_stats["nunique"]
    ).all()
    assert ks_distance(
        real.l_orderkey.value_counts(), line_stats["size"]
    ) <= sampling_tolerance(len(line_stats))
    assert_similar_distributions(real, synthetic, synthetic.columns[2:])


def test_hierarchy_parameters_propagate_from_lineitem_to_region(spark, data_dir):
    fitted = frame(training.fit_hierarchy_parameters(spark, data_dir))
    assert set(fitted.table_name) == set(STAR_TABLES) - {"lineitem"}
    region_params = fitted[fitted.table_name == "region"].second_parameter
    for stat in ("mean", "sd"):
        assert region_params.str.contains(
            rf"nation.*customer.*orders.*{stat}\(lineitem.*l_quantity"
        ).any()
    line_items = read_pandas_table(data_dir, "lineitem")
    scores = (
        line_items.l_extendedprice.rank()
        .sub(0.5)
        .div(len(line_items))
        .map(NormalDist().inv_cdf)
        .groupby(line_items.l_orderkey)
    )
    diagonal = fitted[fitted.first_parameter == fitted.second_parameter].set_index(
        "first_parameter"
    )
    mean, sd = (
        diagonal.loc[f"{stat}(lineitem.l_orderkey: l_extendedprice)"]
        for stat in ("mean", "sd")
    )
    assert (mean.pair_rows, sd.pair_rows) == (scores.ngroups, scores.std().count())
    assert (mean.first_sd, sd.first_mean) == pytest.approx(
        (scores.mean().std(), scores.var().mean() ** 0.5), abs=0.03
    )
    assert np.isfinite(fitted.covariance).all()
