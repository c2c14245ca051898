import numpy as np
import pytest

from tabletwin.llm import embedding_dedup, jobs, jobs_sql
from tabletwin.llm.embedding_dedup import (
    SimilarityConfig,
    decode,
    cluster_embeddings,
    encode,
)
from tests.llm.support import connected_component_ids, make_vectors_df
from tests.support import assert_matches_sql, assert_same_rows


def brute_force(rows):
    ids, matrix, labels = map(np.array, zip(*rows))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    cluster_ids = connected_component_ids(ids.tolist(), np.argwhere(adjacency))
    return [
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, degree, cluster_id in zip(
            ids.tolist(), adjacency.sum(1).tolist(), cluster_ids
        )
    ]


@pytest.fixture(scope="module")
def rows():
    """Generate clusters with cosine similarities near the threshold. One has a third of the rows; some vectors repeat."""
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((120, 70))[
        np.concatenate([np.zeros(250, int), rng.integers(120, size=500)])
    ]
    points = (centroids + 0.145 * rng.standard_normal(centroids.shape)) * rng.uniform(
        0.1, 10, (len(centroids), 1)
    )
    points = np.vstack([points, points[[3] * 30 + [400] * 5]]).astype(np.float32)
    return list(
        zip(
            rng.permutation(len(points)).tolist(),
            points.tolist(),
            (rng.random(len(points)) < 0.1) * 1,
        )
    )


@pytest.mark.parametrize(
    "block_vectors", [4096, 100, 12], ids=["one tile", "many tiles", "routed"]
)
def test_clusters_and_edge_counts_match_brute_force(
    spark, rows, block_vectors, as_if_large
):
    assert_same_rows(
        cluster_embeddings(make_vectors_df(spark, rows), block_vectors=block_vectors),
        brute_force(rows),
    )


def test_full_vectors_are_fetched_only_for_candidate_pairs(spark, monkeypatch):
    materialized_dfs = []
    materialize = embedding_dedup.materialize_by_column
    monkeypatch.setattr(
        embedding_dedup,
        "materialize_by_column",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    points = np.random.default_rng(6).standard_normal((600, 64))
    points[1] = points[0] + 0.01
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    assert (
        cluster_embeddings(make_vectors_df(spark, rows), block_vectors=100)
        .where("NOT kept")
        .count()
        == 1
    )
    _, quantized_df, candidates_df = materialized_dfs
    assert "embedding" not in quantized_df.columns and candidates_df.count() == 2


def test_estimates_are_unbiased_and_within_error_bounds():
    pair, errors = np.zeros((2, 100)), []
    pair[0, 0], pair[1, :2] = 1, [0.98, np.sqrt(1 - 0.98**2)]
    for config in (SimilarityConfig(seed=seed) for seed in range(200)):
        vector, query = pair @ config.rotation(100)
        codes, factors = encode(vector[None])
        errors.append((decode(codes, factors, 100) @ query)[0] - 0.98)
        assert abs(errors[-1]) < config.margins(factors, 100)[0] < 0.16
    assert abs(np.mean(errors)) < 3 * np.std(errors) / np.sqrt(len(errors))


def test_invalid_or_incomparable_vectors_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singleton_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singleton_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    one_dim_rows = [(40, [3.0], 1), (41, [5.0], 1), (None, [-1.0], 1)]
    expected = [(n, 0, n, True) for n, _, _ in singleton_rows] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicate_rows
    ]
    expected += [(40, 1, 40, True), (41, 1, 40, False), (None, 0, None, True)]
    assert_same_rows(
        cluster_embeddings(
            make_vectors_df(
                spark, singleton_rows + duplicate_rows + one_dim_rows, "double"
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_vectors_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, rows, tmp_path):
    make_vectors_df(spark, rows).toPandas().to_parquet(tmp_path / "embeddings.parquet")
    assert_matches_sql(
        jobs.group_similar_embeddings(spark, str(tmp_path)),
        jobs_sql.EMBEDDING_GROUPS,
        str(tmp_path),
    )
