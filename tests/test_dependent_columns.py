"""Tests for automatically learning how numeric values, categories and nulls depend on a row's categorical columns."""

import math

import numpy as np
import pandas as pd
import pytest

from tabletwin.jobs import realism
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.schema import Link, RelationalSchema
from tests.support import (
    assert_same_rows,
    normalize_missing,
    frame,
    ks_distance,
    rank_correlation,
    read_pandas_table,
    tuples,
)
from tests.test_model import table

DEPENDENCY_REFINEMENTS = Refinements(dependencies=True)


def assert_similar_per_group(real, synthetic, slack=0.03):
    categorical_columns = [
        column for column in real if real[column].dtype in (object, bool)
    ]
    real, synthetic = (
        df.astype(dict.fromkeys(categorical_columns, str)) for df in (real, synthetic)
    )
    groups = [
        (f"{c} = {v}", rows, synthetic[synthetic[c] == v])
        for c in categorical_columns
        for v, rows in real.groupby(c)
    ]
    for name, real_group, synthetic_group in [
        ("all", real, synthetic),
        *(group for group in groups if len(group[1]) >= 30),
    ]:
        for column in real:
            context = f"{column} where {name}"
            expected = real_group[column].dropna()
            actual = synthetic_group[column].dropna()
            assert abs(
                len(expected) / len(real_group) - len(actual) / len(synthetic_group)
            ) <= slack + 2.5 / math.sqrt(len(real_group)), context
            if len(expected) < 30:
                continue
            tolerance = slack + 2.5 / math.sqrt(len(expected))
            if column in categorical_columns:
                diffs = expected.value_counts(normalize=True).sub(
                    actual.value_counts(normalize=True), fill_value=0
                )
                assert diffs.abs().max() <= tolerance and set(actual) <= set(
                    real[column]
                ), context
            else:
                assert ks_distance(expected, actual) <= tolerance, context
                assert (
                    real[column].min() <= actual.min()
                    and actual.max() <= real[column].max()
                ), context
                mean_tolerance = 0.05 * abs(
                    expected.mean()
                ) + 5 * expected.std() / math.sqrt(len(expected))
                assert abs(actual.mean() - expected.mean()) <= mean_tolerance, context


def distinct_combinations(df, *columns):
    return set(df[list(columns)].astype(str).itertuples(index=False))


@pytest.fixture(scope="module")
def planted(spark):
    """Fit data with known dependencies and return (model, real rows, synthetic rows).

    The data has a middle category with much higher amounts, a one-to-one mapping of names to codes, nulls that
    depend on a category or on a value's sign, and an XOR interaction.
    """
    rng, n = np.random.default_rng(1), 20_000
    kind, (left, right) = (
        rng.choice(3, n, p=[0.4, 0.33, 0.27]),
        rng.random((2, n)) < 0.5,
    )
    name_ids = rng.integers(0, 12, n)
    balance = rng.normal(size=n)
    parent_ids = rng.integers(0, 2_000, n)
    level = rng.normal(size=2_000)
    child = table(
        spark,
        parent=parent_ids,
        kind=np.array(list("abc"))[kind],
        amount=np.array([10, 1_000, 10])[kind]
        * np.exp(0.1 * level[parent_ids] + 0.1 * rng.normal(size=n)),
        fee=np.array([0, 3, 0])[kind] + rng.normal(size=n),
        premium=np.where(kind == 1, np.nan, rng.random(n)),
        name=[f"name {name_id}" for name_id in name_ids],
        code=[f"{7 * name_id % 12:02d}" if name_id else None for name_id in name_ids],
        balance=balance,
        interest=np.where(balance < 0, np.nan, rng.random(n)),
        left=left,
        right=right,
        signal=0.5 * left + 3 * (left ^ right) + rng.normal(size=n),
        noise=rng.normal(size=n),
    )
    tables = {"parent": table(spark, id=range(2_000), level=level), "child": child}
    schema = RelationalSchema.declare(
        tables, {}, [Link("child", "parent", "parent", "id")]
    )
    model = fit_dataset(tables, schema, refinements=DEPENDENCY_REFINEMENTS)

    def join_to_parent(dataset):
        return frame(dataset["child"]).merge(
            frame(dataset["parent"]), left_on="parent", right_on="id"
        )

    return model, join_to_parent(tables), join_to_parent(generate(model, scale=2))


def test_per_group_distributions_and_means_are_preserved(planted):
    _, real, synthetic = planted
    assert_similar_per_group(
        *(df.drop(columns=["parent", "id", "level"]) for df in (real, synthetic)),
        slack=0.01,
    )
    means = [df.groupby("kind").amount.mean().to_numpy() for df in (real, synthetic)]
    assert means[1] == pytest.approx(means[0], rel=0.01)
    assert distinct_combinations(synthetic, "name", "code") == distinct_combinations(
        real, "name", "code"
    )


def test_nulls_depend_on_categorical_and_numeric_columns(planted):
    synthetic = planted[2]
    assert synthetic.premium.isna().equals(synthetic.kind == "b")
    assert (synthetic.interest.isna() == (synthetic.balance < 0)).mean() > 0.99


def test_numeric_column_can_depend_on_interaction_of_two_flags(planted):
    real, synthetic = (
        df.groupby(["left", "right"]).signal.mean().to_numpy() for df in planted[1:]
    )
    assert synthetic == pytest.approx(real, abs=0.05)


def test_within_category_correlations_are_preserved(planted):
    real, synthetic = (df[df.kind == "a"] for df in planted[1:])
    assert rank_correlation(synthetic.amount, synthetic.fee) == pytest.approx(
        rank_correlation(real.amount, real.fee), abs=0.12
    )
    assert rank_correlation(synthetic.level, synthetic.amount) > 0.4


def test_learned_network_matches_known_dependencies(planted):
    learned = frame(planted[0].describe_dependencies())
    edges = {
        frozenset([row.column_name, other])
        for row in learned.itertuples()
        for other in row.depends_on.split(",")
    }
    pairs = "amount kind, fee kind, premium kind, code name, balance interest, signal left, signal right"
    assert edges == {frozenset(pair.split()) for pair in pairs.split(",")}


def test_frequent_category_distributions_are_preserved_with_long_tail(spark):
    rng, n = np.random.default_rng(3), 9_000
    kind = np.where(
        rng.random(n) < 0.7, rng.integers(0, 3, n), rng.integers(3, 10**6, n)
    )
    tables = {
        "t": table(
            spark,
            kind=kind.astype(str),
            flag=kind == 2,
            x=rng.normal(5 + 9 * (kind == 1)),
        )
    }
    synthetic = generate(
        fit_dataset(
            tables, RelationalSchema.declare(tables), refinements=DEPENDENCY_REFINEMENTS
        )
    )["t"]
    assert_similar_per_group(frame(tables["t"]), frame(synthetic), slack=0)


def test_output_is_independent_of_partitioning(spark, request):
    rng = np.random.default_rng(2)
    kind = rng.integers(0, 4, 900)
    real = table(
        spark,
        kind=kind.astype(str),
        flag=rng.random(900) < kind / 4,
        x=rng.normal(kind % 2, 0.2),
    )

    def fit_and_generate(df):
        return generate(
            fit_dataset(
                {"t": df},
                RelationalSchema.declare({"t": df}),
                refinements=DEPENDENCY_REFINEMENTS,
            )
        )["t"]

    expected = tuples(fit_and_generate(real))
    request.getfixturevalue("as_if_large")
    assert_same_rows(fit_and_generate(real.repartition(5)), expected)


@pytest.mark.parametrize("folder", ["awkward_data_dir", "larger_data_dir"])
def test_job_preserves_per_group_distributions_of_source_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = frame(realism.generate_dependent_columns(spark, folder))
    for name, columns in realism.DEPENDENT_COLUMNS.items():
        real = read_pandas_table(folder, name)[columns]
        synthetic = rows.loc[rows.table_name == name, columns]
        real = pd.concat(
            [
                real.select_dtypes(exclude=float),
                normalize_missing(real.select_dtypes(float)),
            ],
            axis=1,
        )
        assert len(synthetic) == 2 * len(real)
        assert_similar_per_group(real, synthetic)
        assert name != "recon_accounts" or distinct_combinations(
            synthetic, *columns[1:3]
        ) <= distinct_combinations(real, *columns[1:3])
