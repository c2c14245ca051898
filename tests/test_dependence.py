"""Tests that dependence is preserved with key skew, high cardinality, heteroscedasticity and inherited columns."""

import math

import numpy as np
import pandas as pd
import pytest

from tabletwin.jobs import sampling
from tabletwin.model.copula import fit_variables, with_scores
from tabletwin.model.dataset import DatasetModel, fit_dataset
from tabletwin.model.generation import generate, sample_like
from tabletwin.schema import Link, RelationalSchema
from tests.support import (
    frame,
    ks_distance,
    physical_plan,
    rank_correlation,
    read_pandas_table,
)
from tests.test_model import synthesize, table

LINK = Link("child", "parent", "parent", "id")


@pytest.mark.parametrize(
    ("large", "share", "slope"), [(30, 0.0196, 1), (30, 0.0208, 1), (1, 1 / 3, -1)]
)
def test_parent_child_correlation_is_preserved_with_skewed_keys(
    spark, large, share, slope
):
    rng = np.random.default_rng(4)
    level = np.append(2.5, rng.normal(size=1_999))
    parent_ids = np.repeat(np.arange(large), round(share * 20_000))
    parent_ids = np.append(
        parent_ids, rng.integers(large, 2_000, 20_000 - len(parent_ids))
    )
    value = np.where(parent_ids < large, slope, 1) * level[
        parent_ids
    ] + 0.2 * rng.normal(size=len(parent_ids))
    tables = {
        "parent": table(spark, id=range(2_000), level=level),
        "child": table(spark, parent=parent_ids, value=value),
    }
    synthetic = synthesize(tables, {}, [LINK], "hierarchical")
    joined = synthetic["child"].merge(
        synthetic["parent"], left_on="parent", right_on="id"
    )
    expected = rank_correlation(pd.Series(level[parent_ids]), pd.Series(value))
    assert rank_correlation(joined.level, joined.value) == pytest.approx(
        expected, abs=0.1 if large == 1 else 0.02
    )
    assert ks_distance(value, joined.value) < 0.01
    assert sorted(joined.parent.value_counts()) == sorted(
        pd.Series(parent_ids).value_counts()
    )


def test_high_cardinality_categorical_preserves_correlation(spark):
    values = np.random.default_rng(5).permutation(20_000) % 5_000
    synthetic = frame(
        sample_like(
            table(spark, id=range(20_000), code=[f"{n:04d}" for n in values], n=values),
            "id",
        )
    )
    assert rank_correlation(synthetic.code, synthetic.n) > 0.97


def test_parent_dependent_variance_is_fitted_and_reproduced(spark):
    rng = np.random.default_rng(6)
    (level, risk), parent_ids = rng.normal(size=(2, 3_000)), np.repeat(
        np.arange(3_000), 6
    )
    value = 0.7 * level[parent_ids] + np.exp(0.5 * risk[parent_ids]) * rng.normal(
        size=len(parent_ids)
    )
    tables = {
        "parent": table(spark, id=range(3_000), level=level, risk=risk),
        "child": table(
            spark,
            parent=parent_ids,
            value=value,
            steady=rng.normal(size=len(parent_ids)),
        ),
    }
    model = fit_dataset(tables, RelationalSchema.declare(tables, {}, [LINK]))

    def aggregate_by_parent(dataset):
        by_parent = frame(dataset["child"]).groupby("parent")
        child_stats = by_parent.agg(
            mean=("value", "mean"), sd=("value", "std"), steady=("steady", "std")
        )
        return child_stats.join(frame(dataset["parent"]).set_index("id"))

    real = aggregate_by_parent(tables)
    synthetic = aggregate_by_parent(generate(model))
    fitted = (
        frame(model.describe_copulas())
        .set_index(["first_parameter", "second_parameter"])
        .correlation
    )
    for column, stat in [("level", "mean"), ("risk", "sd")]:
        expected = rank_correlation(real[column], real[stat])
        assert expected > 0.7 and fitted[
            column, f"{stat}(child.parent: value)"
        ] == pytest.approx(expected, abs=0.05)
        assert rank_correlation(synthetic[column], synthetic[stat]) == pytest.approx(
            expected, abs=0.05
        )
    assert abs(rank_correlation(synthetic.risk, synthetic.steady)) < 0.08
    assert (
        max(
            ks_distance(real[stat], synthetic[stat])
            for stat in ("mean", "sd", "steady")
        )
        < 0.06
    )


def test_scoring_plan_has_no_lambda_functions(spark):
    df = spark.range(1_000).selectExpr(
        "sqrt(id) AS x", "string(id) AS many", "string(id % 3) AS few"
    )
    variables, dictionary = fit_variables(
        {"t": df}, {"t": [(column,) for column in df.columns]}
    )
    assert "lambda" not in physical_plan(with_scores(df, variables["t"], dictionary))


def parent_child_agreement(parents, children, parent_key, child_key, columns):
    """Flag, for each non-orphan child row and column, whether any parent row with its key has the same value."""
    parents, linked = parents.fillna("\0"), children[
        children[child_key].isin(parents[parent_key])
    ].fillna("\0")
    parent_pairs = {
        column: set(zip(parents[parent_key], parents[column])) for column in columns
    }
    matches = pd.DataFrame(
        {
            c: [pair in parent_pairs[c] for pair in zip(linked[child_key], linked[c])]
            for c in columns
        }
    )
    return matches.assign(every=matches.all(axis=1))


@pytest.mark.parametrize("folder", ["awkward_data_dir", "larger_data_dir"])
def test_item_account_agreement_rate_matches_real_data(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = frame(sampling.generate_inherited_columns(spark, folder))
    names = ["recon_accounts", "recon_items"]
    real = [read_pandas_table(folder, name) for name in names]
    synthetic = [rows[rows.table_name == name] for name in names]
    columns = rows.columns[3:]
    assert [len(df) for df in synthetic] == [
        real[0].account_number.nunique(),
        len(real[1]),
    ]
    assert synthetic[0].account_number.is_unique and synthetic[1].item_id.is_unique
    assert synthetic[1].account_number.dropna().isin(synthetic[0].account_number).all()
    expected, actual = (
        parent_child_agreement(*dataset, "account_number", "account_number", columns)
        for dataset in (real, synthetic)
    )
    assert len(actual) == len(expected)
    assert (
        abs(actual.mean() - expected.mean())
        <= 0.001 + 4 * expected.std() / math.sqrt(len(expected))
    ).all()
    for real_df, synthetic_df in zip(real, synthetic):
        key_concentration = (
            real_df.account_number.value_counts(normalize=True) ** 2
        ).sum()
        for column in columns:
            assert set(synthetic_df[column]) <= {*real[0][column], *real[1][column]}
            proportions = [
                df[column].fillna("\0").value_counts(normalize=True)
                for df in (real_df, synthetic_df)
            ]
            assert proportions[0].sub(
                proportions[1], fill_value=0
            ).abs().max() <= 0.03 + 2.5 * math.sqrt(key_concentration)


def test_reloaded_model_preserves_inherited_column_type_and_agreement_rate(
    spark, tmp_path
):
    rng = np.random.default_rng(7)
    grade = rng.integers(0, 2, 500)
    parent_ids = rng.integers(0, 500, 8_000)
    child_grade = np.where(
        rng.random(8_000) < 0.6, grade[parent_ids], 1 - grade[parent_ids]
    )
    tables = {
        "parent": table(spark, id=range(500), grade=grade),
        "child": table(spark, parent=parent_ids, grade=child_grade),
    }
    schema = RelationalSchema.declare(tables, {}, [LINK])
    fit_dataset(
        tables, schema, "independent", inherited_columns={"child.parent": ["grade"]}
    ).save(str(tmp_path))
    synthetic = generate(DatasetModel.load(spark, str(tmp_path)))
    assert synthetic["child"].dtypes == tables["child"].dtypes
    agreement = parent_child_agreement(
        frame(synthetic["parent"]), frame(synthetic["child"]), "id", "parent", ["grade"]
    )
    assert agreement.grade.mean() == pytest.approx(0.6, abs=0.025)
    with pytest.raises(ValueError, match="non-key columns of child"):
        fit_dataset(tables, schema, inherited_columns={"child.parent": ["id"]})
