import math

import numpy as np
import pytest

from tabletwin.llm import jobs, jobs_sql, search
from tabletwin.llm.search import TILE_COMPONENTS, top_k
from tests.llm.support import make_vectors_df
from tests.support import assert_matches_sql, assert_same_rows


def brute_force(queries, candidates, k):
    def quantize_valid_vectors(rows):
        valid_rows = [
            (n, v)
            for n, v, _ in rows
            if None not in (n, v) and None not in v and all(map(math.isfinite, v))
        ]
        return [(n, [math.floor(64 * x) for x in vector]) for n, vector in valid_rows]

    results = []
    quantized_candidates = quantize_valid_vectors(candidates)
    for query_id, query in quantize_valid_vectors(queries):
        scores = [
            (n, max(-(2**63), min(2**63 - 1, sum(map(int.__mul__, query, vector)))))
            for n, vector in quantized_candidates
        ]
        neighbors = sorted(
            (pair for pair in scores if pair[0] != query_id),
            key=lambda pair: (-pair[1], pair[0]),
        )[:k]
        results += [(query_id, rank, *pair) for rank, pair in enumerate(neighbors, 1)]
    return results


@pytest.mark.parametrize(
    "tile_components", [TILE_COMPONENTS, 24 * 90], ids=["one tile", "many tiles"]
)
def test_top_k_matches_brute_force_with_ties_and_duplicates(
    spark, tile_components, as_if_large
):
    rng = np.random.default_rng(6)
    points = (
        rng.standard_normal((3000, 24))
        * rng.choice([0.02, 0.3], (3000, 1))
        * np.linspace(0.2, 1, 24)
    )
    points[::3] = points[1]
    rows = [
        (n, point, 0)
        for n, point in zip((rng.permutation(3000) - 50).tolist(), points.tolist())
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    actual_df = top_k(
        make_vectors_df(spark, queries, "double"),
        make_vectors_df(spark, rows, "double"),
        tile_components=tile_components,
    )
    assert_same_rows(actual_df, brute_force(queries, rows, 20))


def test_prunes_cells_below_score_threshold(spark, monkeypatch):
    visit_counts = []
    original_visited = search._TopKSearch.visited
    monkeypatch.setattr(
        search._TopKSearch,
        "visited",
        lambda *args: visit_counts.append(args[1].count()) or original_visited(*args),
    )
    rng = np.random.default_rng(7)
    points = rng.standard_normal((8, 16))[
        rng.integers(8, size=3000)
    ] + 0.1 * rng.standard_normal((3000, 16))
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    vectors_df = make_vectors_df(spark, rows, "double")
    actual_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, tile_components=16 * 75
    )
    assert_same_rows(actual_df, brute_force(rows[::20], rows, 20))
    assert sum(visit_counts) < 0.3 * 150 * 40


@pytest.mark.parametrize(
    "tile_components", [TILE_COMPONENTS, 9], ids=["one tile", "many tiles"]
)
def test_handles_invalid_and_edge_case_vectors(spark, tile_components):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf")]]
    valid_vectors = [
        [],
        [0.0, 0.0],
        [-0.001],
        [1.0, 2.0, 3.0],
        [1e7 + 1, 3.0],
        [3e7 + 1, -1.0],
        [1e30, 1e30],
        [-1e200],
    ]
    queries = [
        (n, vector, None) for n, vector in enumerate(invalid_vectors + valid_vectors)
    ] + [(None, [1.0], 0)]
    rows = [*queries, (50, [2.0], 0), (50, [2.0], 0)]
    actual_df = top_k(
        make_vectors_df(spark, queries, "double"),
        make_vectors_df(spark, rows, "double"),
        tile_components=tile_components,
    )
    assert_same_rows(actual_df, brute_force(queries, rows, 20))


@pytest.mark.parametrize(
    "size", [1e6, 1e7, 1e100], ids=["exact", "partly saturated", "saturated"]
)
def test_oversized_vectors_match_brute_force_beyond_double_precision(spark, size):
    rng = np.random.default_rng(8)
    points = size * rng.standard_normal((700, 16))
    points[::3] = points[0] + rng.integers(-1, 2, (234, 16)) / 64
    points[1::50] /= size
    rows = [
        (n, point, 0)
        for n, point in zip(rng.permutation(700).tolist(), points.tolist())
    ]
    actual_df = top_k(
        make_vectors_df(spark, rows[:30], "double"),
        make_vectors_df(spark, rows, "double"),
    )
    assert_same_rows(actual_df, brute_force(rows[:30], rows, 20))


def test_prunes_oversized_pairs_below_score_threshold():
    points = np.floor(1e8 * np.random.default_rng(9).standard_normal((2000, 16)))
    thresholds = np.sort(points[:10] @ points.T)[:, -20]
    query_indices, _, _ = search._oversized_pairs_above_threshold(
        points[:10], points, np.array_split(np.arange(16), 8), thresholds
    )
    assert (
        20 <= np.bincount(query_indices).min() <= np.bincount(query_indices).max() <= 22
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df = make_vectors_df(spark, [(0, [1.0], 0)])
    empty_df = make_vectors_df(spark, [])
    assert all(
        top_k(*inputs).isEmpty()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (empty_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, data_dir), jobs_sql.NEAREST_EMBEDDINGS, data_dir
    )
