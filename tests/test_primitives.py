"""Tests comparing ordering, expansion, skew joins, connected components and nearest neighbors with brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.operators import skew
from tabletwin.operators.components import connected_components, find_linked_groups
from tabletwin.operators.expansion import (
    explode_intervals,
    join_intervals,
    generate_child_rows,
)
from tabletwin.operators.nearest import find_nearest_records
from tabletwin.operators.ordering import running_totals, permute_numbers
from tabletwin.runtime import create_local_df
from tabletwin.schema import Link
from tests.support import assert_same_rows, frame, physical_plan, tuples


def test_running_totals_match_sequential_sum(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 0, 1]), n, rng.choice([0, 1, 10**12])) for n in range(500)
    ]
    expected = []
    for group in (0, 1):
        group_rows = sorted((row for row in rows if row[0] == group), reverse=True)
        prefix_sums = list(
            itertools.accumulate((weight for _, _, weight in group_rows), initial=0)
        )
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group_rows, prefix_sums)
        ]
    totals_df = running_totals(
        create_local_df(spark, rows, "g int, n int, w bigint"),
        [F.desc("n")],
        ["w"],
        by=["g"],
    )
    assert_same_rows(totals_df, expected)
    assert "SinglePartition" not in physical_plan(totals_df)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 9_973])
def test_permute_numbers_returns_random_permutation(spark, size):
    numbers_df = spark.range(size).selectExpr("id", "id AS n")
    permuted = frame(
        permute_numbers(numbers_df, "n", size, RandomDraws(1, "test", "0"))
    )
    assert sorted(permuted.n) == list(range(size))
    if size > 1_000:
        assert (
            abs(permuted.id.corr(permuted.n)) < 0.04
            and abs(permuted.n.autocorr()) < 0.04
        )


def test_large_interval_is_exploded_evenly_across_partitions(spark):
    parents_df = create_local_df(
        spark,
        [("a", 0, 2), ("b", 2, 0), ("c", 2, 400_000)],
        "key string, start bigint, size bigint",
    )
    children = frame(
        explode_intervals(parents_df, "start", "size", "n", 400_002).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert (
        sorted(children.n) == list(range(400_002))
        and (children.key == np.where(children.n < 2, "a", "c")).all()
    )
    assert (
        children.task.value_counts().max()
        < 1.2 * 400_002 / spark.sparkContext.defaultParallelism
    )


def test_child_rows_are_numbered_in_key_order(spark, as_if_large):
    parents_df = create_local_df(
        spark, [("é", 1), ("b", 0), ("a", 2), ("B", 1)], "key string, n int"
    )
    assert_same_rows(
        generate_child_rows(parents_df, "key", "n"),
        [("B", 1, 1), ("a", 1, 2), ("a", 2, 3), ("é", 1, 4)],
    )


@pytest.mark.parametrize(
    ("row_bytes", "join"),
    [(8, "BroadcastHashJoin"), (None, "SortMergeJoin"), (1 << 30, "SortMergeJoin")],
)
def test_range_join_matches_points_to_intervals(spark, row_bytes, join):
    sizes = [3, 0, 5_000, *[1] * 200, 0, 70]
    starts = list(itertools.accumulate(sizes, initial=0))
    intervals_df = create_local_df(
        spark,
        zip(itertools.count(), starts, sizes),
        "owner int, start bigint, size bigint",
    )
    points_df = spark.range(starts[-1] + 2)
    joined_df = join_intervals(
        points_df,
        "id",
        intervals_df,
        "start",
        "size",
        total=starts[-1],
        count=len(sizes),
        row_bytes=row_bytes,
    )
    assert join in physical_plan(joined_df)
    assert_same_rows(
        joined_df,
        list(enumerate([*np.repeat(range(len(sizes)), sizes).tolist(), None, None])),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("most_partners", [0, 10])
def test_skew_join_matches_regular_join(
    spark, as_if_large, monkeypatch, how, most_partners
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_PARTNERS", most_partners)
    keys = ["hot"] * 50 + [None] * 20 + ["lost"] * 9 + ["cold", "unknown"]
    skewed_df = create_local_df(
        spark, zip(keys, itertools.count()), "key string, n int"
    )
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
        "key string, value int",
    )
    assert len(skew.find_hot_key_hashes(skewed_df, "key")) == 3
    assert_same_rows(
        skew.lookup(skewed_df, lookup_df, "key", how),
        tuples(skewed_df.join(lookup_df, "key", how)),
    )


def test_connected_components_handles_long_chains_and_hubs(spark, as_if_large):
    nodes = random.Random(2).sample(range(10**6), 1_500)
    chain = nodes[:600]
    star = nodes[600:1_400]
    pairs = nodes[1_400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ] * 2
    components = frame(
        connected_components(
            create_local_df(spark, edges, "a int, b int"), chunk_edges=50
        )
    )
    assert components.node.is_unique
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert set(components.groupby("component").node.agg(frozenset)) == set(
        map(frozenset, expected)
    )


def test_linked_groups_ignore_members_without_parent_or_link_value(spark):
    member_rows = [
        ("unmatched", "a"),
        ("unmatched", "b"),
        ("1", "c"),
        ("2", "d"),
        ("stray", "gone"),
        ("3", "e"),
        ("3", "f"),
    ]
    link_rows = [
        ("1", "x"),
        ("2", "y"),
        ("stray", "x"),
        ("stray", "y"),
        ("3", "y"),
        ("3", "z"),
    ]
    tables = {
        "top": create_local_df(spark, [(key,) for key in "abcdef"], "id string"),
        "middle": create_local_df(spark, member_rows, "id string, top string"),
        "bottom": create_local_df(spark, link_rows, "middle string, tie string"),
    }
    groups_df = find_linked_groups(
        tables,
        Link("middle", "top", "top", "id"),
        Link("bottom", "middle", "middle", "id"),
        "tie",
    )
    assert_same_rows(
        groups_df,
        [*((key, key, 1) for key in "abc"), *((key, "d", 3) for key in "def")],
    )


def brute_force_distances(real, synthetic, block_key, features):
    """Return standardized distances from each synthetic row to every real row, with infinity across blocks."""
    real_features, synthetic_features = (
        pdf[features].apply(lambda c: c.astype("int64") if c.dtype.kind == "M" else c)
        for pdf in (real, synthetic)
    )
    stddev = real_features.std(ddof=0).replace(0, np.inf)
    scaled_diffs = (
        synthetic_features.to_numpy(float)[:, None] - real_features.to_numpy(float)
    ) / stddev.to_numpy()
    return np.where(
        synthetic[block_key].to_numpy()[:, None] == real[block_key].to_numpy(),
        np.linalg.norm(scaled_diffs, axis=2),
        np.inf,
    )


@pytest.mark.parametrize("tile_rows", [100, 100_000])
def test_nearest_records_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    ddl = "id int, block string, x double, y bigint, constant double"

    def make_rows(count, blocks, shift):
        x = np.where(rng.random(count) < 0.3, 1.0, rng.lognormal(0, 1.5, count) + shift)
        return list(
            zip(
                range(count),
                rng.choice(blocks, count),
                x,
                rng.geometric(0.7, count),
                [0.5] * count,
            )
        )

    real = create_local_df(
        spark, [*make_rows(3_000, list("aaaaaaaab"), 0), (3_000, "c", 5.0, 5, 0.5)], ddl
    )
    synthetic = create_local_df(
        spark, make_rows(500, list("aabcd"), 0) + make_rows(400, ["a"], -50), ddl
    )
    nearest = frame(
        find_nearest_records(
            real, synthetic, "id", "block", ["x", "y", "constant"], tile_rows
        )
    )
    assert (
        len(nearest) == 900
        and (nearest.distance.isna() == (nearest.block == "d")).all()
    )
    nearest = nearest.dropna()
    distances = brute_force_distances(frame(real), nearest, "block", ["x", "y"])
    assert nearest.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert nearest.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(nearest)), nearest.real_key.astype(int)]
    )
