"""Tests for model fitting and data generation on small tables with known structure."""

import datetime as dt
import decimal
import json
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tabletwin.jobs import training
from tabletwin.jobs.datasets import STAR_TABLES, STAR_KEYS, STAR_LINKS
from tabletwin.model.copula import score_correlations
from tabletwin.model.dataset import DatasetModel, fit_dataset
from tabletwin.model.generation import TooFewParentsError, generate, sample_like
from tabletwin.model.incremental import RunningCounts
from tabletwin.model.numeric import MAX_CELL_SHARE, exact_percentiles, fit_numeric
from tabletwin.operators import expansion
from tabletwin.operators.discovery import Thresholds, profile_dataset
from tabletwin.schema import Link, LinkCycleError, RelationalSchema
from tabletwin.sources import store
from tabletwin.sources.parquet import read_tables
from tests.support import (
    assert_referential_integrity,
    assert_similar_distributions,
    assert_same_rows,
    normalize_missing,
    frame,
    ks_distance,
    rank_correlation,
    read_pandas_table,
    tuples,
)

METHODS = ["hierarchical", "independent"]


def table(spark, **columns):
    arrow_table = pa.table(columns)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def synthesize(tables, primary_keys, links, method, **options):
    model = fit_dataset(
        tables, RelationalSchema.declare(tables, primary_keys, links), method
    )
    return {name: frame(df) for name, df in generate(model, **options).items()}


def test_reproduces_edge_case_distributions(spark):
    rng, n = np.random.default_rng(0), 20_000
    timestamps = rng.integers(0, 86_400, n).astype("m8[s]") + np.datetime64(
        "2024-03-10", "us"
    )
    df = table(
        spark,
        id=np.arange(n),
        long_tail=rng.lognormal(5, 1.5, n).round(2),
        spike=np.where(rng.random(n) < 0.4, 5.25, rng.normal(5, 1, n)),
        narrow=1e9 + rng.random(n) * 1e-3,
        two_sided=rng.standard_cauchy(n) * 1e-200,
        gaps=rng.choice([1, 5, 1_000], n).astype("int16"),
        sentinel=np.where(
            rng.random(n) < 0.01,
            np.datetime64("9999-12-31T23:59:59.999999"),
            timestamps,
        ),
        midnights=(np.arange(n) % 1_000).astype("m8[D]")
        + np.datetime64("2020-01-01", "us"),
        constant=np.full(n, 0.1),
        sparse=np.where(rng.random(n) < 0.8, np.nan, rng.random(n)),
        nothing=np.full(n, np.nan),
        money=pa.array(
            [decimal.Decimal(int(cents)) / 100 for cents in rng.integers(-999, 999, n)],
            pa.decimal128(3, 2),
        ),
        words=[f"w{rank}" for rank in rng.zipf(1.3, n)],
    )
    real = frame(df).astype({"money": float})
    synthetic = frame(sample_like(df, "id", 10)).astype({"money": float})
    assert_similar_distributions(real, synthetic, real.columns[1:], tolerance=0.015)
    assert (
        set(synthetic.gaps) == {1, 5, 1_000}
        and (synthetic.long_tail == synthetic.long_tail.round(2)).all()
    )
    assert (
        synthetic.midnights.nunique() == 1_000
        and synthetic.midnights.value_counts().std() < 1.1 * 200**0.5
    )
    assert synthetic.long_tail.mean() == pytest.approx(real.long_tail.mean(), rel=0.07)
    for marginal in fit_numeric(
        {"t": df}, [("t", name) for name in ("spike", "narrow", "sentinel")]
    ).values():
        range_counts = [
            count
            for low, high, count in zip(marginal.lows, marginal.highs, marginal.counts)
            if low < high
        ]
        assert (
            sum(marginal.counts) == n and max(range_counts) <= 1.5 * MAX_CELL_SHARE * n
        )


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [1.0, 3.0],
        [2.0, 2.0, 9.0],
        list(range(101)),
        [n % 7 * 1.5 for n in range(350)],
    ],
)
def test_percentiles_interpolate_like_numpy(spark, values):
    grid = frame(
        exact_percentiles({"t": table(spark, x=[*values, None])}, [("t", "x")])
    ).sort_values("percent")
    assert (
        list(grid.percent) == list(range(101))
        and grid["quantile"].is_monotonic_increasing
    )
    assert grid["quantile"].to_numpy() == pytest.approx(
        np.percentile(values, range(101))
    )


def exact_score_correlations(pdf):
    def to_normal_scores(column):
        counts = column.value_counts().sort_index()
        counts = (
            counts.sort_values(ascending=False, kind="stable")
            if column.dtype == object
            else counts
        )
        return column.map(
            ((counts.cumsum() - counts / 2) / counts.sum()).map(NormalDist().inv_cdf)
        ).astype(float)

    scores = pd.DataFrame({name: to_normal_scores(pdf[name]) for name in pdf})
    non_null = scores.notna().astype(int)
    return (non_null.T @ non_null), scores.corr().fillna(0)


def assert_close_to_exact(actual, pdf):
    pair_counts, correlations = exact_score_correlations(pdf)
    assert len(actual) == len(pdf.columns) ** 2
    for col_a, col_b, pair_count, correlation in actual:
        assert pair_count == pair_counts.loc[col_a, col_b]
        assert correlation == (
            1
            if col_a == col_b
            else pytest.approx(correlations.loc[col_a, col_b], abs=0.003)
        )


def test_item_copula_matches_exact_correlations(spark, any_data_dir):
    real = normalize_missing(
        read_pandas_table(any_data_dir, "recon_items"), blanks=False
    )[list(training.ITEM_MEASURES)]
    assert_close_to_exact(tuples(training.fit_copula(spark, any_data_dir)), real)


def test_copula_scores_all_categories_of_high_cardinality_column(spark):
    numbers = np.random.default_rng(1).permutation(3_000)
    df = table(
        spark,
        code=[f"{n:04d}" if n % 50 else None for n in numbers],
        n=numbers,
        constant=np.ones(3_000),
    )
    assert_close_to_exact(tuples(score_correlations(df, df.columns)), frame(df))


@pytest.fixture(scope="module")
def family_tree(spark):
    """Return tables and links where order count and size increase with customer wealth.

    Line prices depend on the customer rather than the order.
    """
    rng = np.random.default_rng(2)
    wealth = rng.normal(size=3_000)
    preference = rng.normal(size=3_000)
    shop_level = rng.normal(size=500)
    customer_ids = np.repeat(
        np.arange(3_000),
        np.clip(np.rint(3 + wealth + rng.normal(size=3_000)), 0, None).astype(int),
    )
    shop_ids = np.where(
        rng.random(len(customer_ids)) < 1 / 3,
        0,
        rng.integers(1, 500, len(customer_ids)),
    )
    order_ids = np.repeat(np.arange(len(customer_ids)), 2)
    tables = {
        "lines": table(
            spark,
            order=order_ids,
            price=wealth[customer_ids[order_ids]] + rng.normal(size=len(order_ids)),
        ),
        "orders": table(
            spark,
            id=np.arange(len(customer_ids)),
            customer=customer_ids,
            shop=shop_ids,
            size=np.exp(wealth[customer_ids] + rng.normal(size=len(customer_ids))),
            style=preference[customer_ids] + rng.normal(size=len(customer_ids)),
            service=shop_level[shop_ids] + 0.5 * rng.normal(size=len(customer_ids)),
            noise=rng.normal(size=len(customer_ids)),
        ),
        "customers": table(spark, id=np.arange(3_000), wealth=wealth),
        "shops": table(spark, id=np.arange(500), level=shop_level),
    }
    links = [
        Link("lines", "order", "orders", "id"),
        Link("orders", "customer", "customers", "id"),
        Link("orders", "shop", "shops", "id"),
    ]
    return tables, links


def compute_rank_correlations(tables):
    orders = tables["orders"].merge(
        tables["customers"].add_prefix("c_"), left_on="customer", right_on="c_id"
    )
    lines = tables["lines"].merge(orders, left_on="order", right_on="id")
    siblings = (
        orders.groupby("customer")
        .nth(0)
        .merge(orders.groupby("customer").nth(1), on="customer")
    )
    order_counts = tables["customers"].id.map(orders.customer.value_counts()).fillna(0)
    pairs = [
        (tables["customers"].wealth, order_counts),
        (orders.c_wealth, orders["size"]),
        (lines.c_wealth, lines.price),
        (
            tables["shops"].level,
            tables["shops"].id.map(orders.groupby("shop").service.mean()),
        ),
        (siblings.style_x, siblings.style_y),
        (siblings.noise_x, siblings.noise_y),
    ]
    return np.array([rank_correlation(*pair) for pair in pairs])


@pytest.mark.parametrize("method", METHODS)
def test_only_hierarchical_model_preserves_cross_table_correlations(
    family_tree, method
):
    tables, links = family_tree
    real = {name: frame(df) for name, df in tables.items()}
    synthetic = synthesize(tables, {}, links, method, scale=2)
    assert_referential_integrity(synthetic, links, filled=True)
    assert_similar_distributions(
        real["orders"],
        synthetic["orders"],
        ["size", "style", "service", "noise"],
        tolerance=0.04,
    )
    top_shop_shares = (
        synthetic["orders"].shop.value_counts(normalize=True).to_numpy()[:3]
    )
    assert top_shop_shares == pytest.approx([1 / 6, 1 / 6, 0], abs=0.01)
    assert compute_rank_correlations(real)[:-1].min() > 0.4
    assert compute_rank_correlations(synthetic) == pytest.approx(
        compute_rank_correlations(real) if method == "hierarchical" else np.zeros(6),
        abs=0.1,
    )


def test_five_level_hierarchy_with_few_root_rows_preserves_distributions(
    spark, larger_data_dir
):
    synthetic = synthesize(
        read_tables(spark, larger_data_dir, STAR_TABLES),
        STAR_KEYS,
        STAR_LINKS,
        "hierarchical",
    )
    assert_referential_integrity(synthetic, STAR_LINKS, filled=True)
    for name in STAR_TABLES:
        real = read_pandas_table(larger_data_dir, name)
        assert len(synthetic[name]) == len(real)
        assert_similar_distributions(
            real,
            synthetic[name],
            [column for column in real if not column.endswith("key")],
        )


def test_shuffle_joins_match_broadcast_joins(family_tree, monkeypatch):
    tables, links = family_tree
    tables = tables | {
        "orders": tables["orders"].selectExpr("*", "string(id % 1000) AS label")
    }
    model = fit_dataset(tables, RelationalSchema.declare(tables, {}, links))
    expected = sorted(tuples(generate(model)["orders"]))
    monkeypatch.setattr(expansion, "MAX_BROADCAST_BYTES", 0)
    assert sorted(tuples(generate(model)["orders"])) == expected
    assert sorted(tuples(generate(model, seed=7)["orders"])) != expected


@pytest.mark.parametrize("method", METHODS)
def test_all_primary_key_types_stay_unique(spark, method):
    rng = np.random.default_rng(3)
    pairs = np.unique(
        np.stack([rng.integers(0, 300, 900), rng.integers(0, 8, 900)], axis=1), axis=0
    )
    tables = {
        "a": table(
            spark,
            id=np.arange(300),
            code=[f"K{n % 10}{n // 10:02d}" for n in range(300)],
        ),
        "b": table(spark, id=[dt.date(2020, 1, n + 1) for n in range(8)]),
        "shared": table(spark, a=np.arange(0, 300, 2).astype(float)),
        "bridge": table(
            spark,
            a=pairs[:, 0],
            b=[dt.date(2020, 1, n + 1) for n in pairs[:, 1]],
            w=rng.random(len(pairs)),
        ),
        "lines": table(spark, a=pairs[:, 0], part=[chr(65 + n) for n in pairs[:, 1]]),
        "alone": table(spark, x=pairs[:, 0], y=pairs[:, 1]),
        "by_code": table(spark, code=["K100", "K100", "K201"]),
        "of_both": table(spark, a=rng.choice(np.arange(0, 300, 2), 400)),
    }
    primary_keys = {
        "a": ["id"],
        "shared": ["a"],
        "bridge": ["a", "b"],
        "lines": ["a", "part"],
        "alone": ["x", "y"],
    }
    links = [
        Link(child, "a", "a", "id")
        for child in ("shared", "bridge", "lines", "of_both")
    ]
    links += [
        Link("bridge", "b", "b", "id"),
        Link("by_code", "code", "a", "code"),
        Link("of_both", "a", "shared", "a"),
    ]
    synthetic = synthesize(tables, primary_keys, links, method, scale=0.5)
    assert_referential_integrity(synthetic, links, filled=True)
    assert all(
        len(pdf) and list(pdf.columns) == tables[name].columns
        for name, pdf in synthetic.items()
    )
    assert not any(
        synthetic[name].duplicated(key).any() for name, key in primary_keys.items()
    )
    expected_fanout = pd.Series(pairs[:, 0]).value_counts().clip(upper=4)
    assert ks_distance(expected_fanout, synthetic["bridge"].a.value_counts()) < 0.15


@pytest.mark.parametrize(
    ("scale", "rows"), [(0.5, 2), (0.1, 0), (0.6, 3), (400, 2_000)]
)
def test_scaled_row_count_rounds_down_and_keys_stay_unique_on_format_overflow(
    spark, scale, rows
):
    synthetic = frame(
        sample_like(table(spark, id=list("ABCDE"), flag=[True] * 5), "id", scale)
    )
    assert (
        list(synthetic.columns) == ["id", "flag"]
        and len(synthetic) == synthetic.id.nunique() == rows
    )


@pytest.mark.parametrize("method", METHODS)
def test_child_rows_need_all_required_parents(spark, method):
    tables = {
        "a": table(spark, id=range(40)),
        "b": table(spark, id=[1]),
        "c": table(spark, a=range(40), b=[1] * 40),
    }
    links = [Link("c", "a", "a", "id"), Link("c", "b", "b", "id")]
    with pytest.raises(
        TooFewParentsError, match="c.b -> b.id has room for 0 of 20 rows"
    ):
        synthesize(tables, {}, links, method, scale=0.5)
    synthetic = synthesize(
        tables | {"b": tables["b"].limit(0)}, {}, links, method, scale=0.5
    )
    assert [len(pdf) for pdf in synthetic.values()] == [20, 0, 0]


def test_child_rows_are_numbered_per_parent_and_globally(spark, as_if_large):
    counts = {"b": 9_000, "a": 2, "c": 0, "d": 1}
    numbered_df = expansion.generate_child_rows(
        table(spark, key=list(counts), n=list(counts.values())), "key", "n"
    )
    children = [(key, n) for key in sorted(counts) for n in range(1, counts[key] + 1)]
    assert_same_rows(numbered_df, [(*child, n) for n, child in enumerate(children, 1)])


def test_bridge_table_with_existing_parents_has_unique_pairs_and_preserves_fanout(
    spark,
):
    pairs = np.unique(
        np.random.default_rng(9).integers(0, [400, 30], (1_500, 2)), axis=0
    )
    parents = {
        "a": table(spark, id=range(1_000, 1_600)),
        "b": table(spark, id=[*range(50, 70), 50]),
    }
    tables = parents | {"bridge": table(spark, a=pairs[:, 0], b=pairs[:, 1])}
    schema = RelationalSchema.declare(
        tables, {"bridge": ["a", "b"]}, [Link("bridge", x, x, "id") for x in parents]
    )
    bridge = frame(
        generate(fit_dataset(tables, schema, "independent"), existing=parents)["bridge"]
    )
    assert not bridge.duplicated().any()
    assert (set(bridge.a), set(bridge.b)) == (
        set(range(1_000, 1_600)),
        set(range(50, 70)),
    )
    assert (
        ks_distance(pd.Series(pairs[:, 0]).value_counts(), bridge.a.value_counts())
        < 0.08
    )


def test_profiles_and_samples_wide_table_with_special_column_names(spark):
    names = [
        "count",
        "subject",
        "value",
        "key",
        "step",
        "a.b",
        "it's",
        *(f"c{n}" for n in range(103)),
    ]
    exprs = ["id % {}", "string(id % {})", "id / {}"]
    df = spark.range(300).selectExpr(
        "id", *(f"{exprs[n % 3].format(n + 2)} AS `{x}`" for n, x in enumerate(names))
    )
    assert profile_dataset(
        {"wide": df}, Thresholds(max_composite_key_size=1)
    ).confirm().primary_keys["wide"] == ("id",)
    assert_similar_distributions(frame(df), frame(sample_like(df, "id", 5)), names)


def test_rejects_link_cycles_unknown_columns_and_nested_types(spark):
    tables = {name: table(spark, id=[1], up=[1]) for name in "abc"}
    cycle = [Link(child, "up", parent, "id") for child, parent in ["ab", "bc", "ca"]]
    with pytest.raises(LinkCycleError, match="a -> b -> c -> a"):
        fit_dataset(tables, RelationalSchema.declare(tables, {}, cycle))
    with pytest.raises(ValueError, match="unknown column: a.nope"):
        RelationalSchema.declare(tables, {"a": ["nope"]})
    with pytest.raises(ValueError, match="table.nested is array"):
        sample_like(table(spark, id=[1], nested=[[1]]), "id")


def test_save_overwrites_previous_model_and_omits_key_values(spark, tmp_path):
    # The keys are dummy test values.
    tables = {
        "p": table(spark, id=["SECRET-1", "SECRET-2"], x=[1, 2]),
        "c": table(spark, p=["SECRET-1"], y=["v"]),
    }
    schema = RelationalSchema.declare(tables, {}, [Link("c", "p", "p", "id")])
    for method in METHODS:
        model = fit_dataset(tables, schema, method)
        model.save(str(tmp_path))
        loaded = DatasetModel.load(spark, str(tmp_path))
        assert loaded.method == method
        assert_same_rows(generate(loaded, 20)["c"], tuples(generate(model, 20)["c"]))
    assert "SECRET" not in json.dumps(
        [store.TableStore(spark, str(tmp_path)).notes, tuples(loaded.dictionary)]
    )


def test_batch_merge_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    batches = {"first": ["a", "a", "b"], "second": ["b", None], "third": ["a", "c"]}
    merge_results = [
        RunningCounts(spark, str(tmp_path), ["k"], ["k"]).merge(
            batch_id, table(spark, k=batches[batch_id])
        )
        for batch_id in ["first", "second", "first", "third", "third"]
    ]
    counts = RunningCounts(spark, str(tmp_path), ["k"], ["k"])
    assert (
        merge_results == [True, True, False, True, False]
        and len(counts.store.parts["keys"]) == 1
    )
    assert_same_rows(
        counts.category_counts(), [("k", "a", 3), ("k", "b", 2), ("k", "c", 1)]
    )
    assert tuples(counts.size_summary()) == [("k", 3, 6, 2.0, 2.0, 3)]
    with pytest.raises(ValueError, match="other columns"):
        RunningCounts(spark, str(tmp_path), ["other"])
