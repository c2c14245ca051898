import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tabletwin.llm import jaccard, jobs, jobs_sql, shingles
from tests.llm.support import make_documents_df, connected_component_ids, split_words
from tests.support import assert_matches_sql, assert_same_rows, tuples


def shingle_set(text, shingle_size=5):
    words = split_words(text and text.encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force(rows, similarity):
    sets = [shingle_set(text, similarity.words) for _, text in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= similarity.percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (ids[n], len(sets[n]), cluster_id, degrees[n])
        for n, cluster_id in enumerate(connected_component_ids(ids, edges))
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(4), []
    for length, copies in [
        (3, 5),
        (9, 8),
        (30, 20),
        (70, 40),
        (150, 130),
        (400, 20),
    ] + [(60, 1)] * 60:
        original = [f"é{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(copies):
            edited = [
                word if rng.random() > 0.012 else f"x{rng.randrange(99)}"
                for word in original
            ]
            texts.append(
                " ".join(edited[rng.randrange(1 + length // 8) :])
                + f" {make_numbered_words(0, 9)}" * rng.randrange(2)
            )
    chain = [make_numbered_words(100 + 8 * step, 200 + 8 * step) for step in range(25)]
    at_threshold = [
        make_numbered_words(1000, 1084),
        make_numbered_words(1000, 1104),
        make_numbered_words(2000, 2083),
        make_numbered_words(2000, 2104),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "Hello  World",
        "hello\x0bworld ",
        "É a",
        "é a",
        "a\u00a0b",
        "a b",
        "a a a a a a a",
    ]
    texts += [
        *chain,
        *at_threshold,
        *edge_cases,
        *[make_numbered_words(3000, 3040)] * 60,
        make_numbered_words(5000, 45_000),
        make_numbered_words(9000, 46_000),
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, "a b"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
        (900, "same id"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [jaccard.SimilarityConfig(), jaccard.SimilarityConfig(words=2, percent=55)],
)
def test_clusters_and_edge_counts_match_brute_force(spark, rows, similarity):
    assert_same_rows(
        jaccard.jaccard_groups(make_documents_df(spark, rows), similarity),
        brute_force(rows, similarity),
    )


def test_small_cells_and_shuffle_joins_do_not_change_results(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr("tabletwin.llm.jaccard.MAX_BROADCAST_CLASSES", 0)
    monkeypatch.setattr("tabletwin.llm.groups.MAX_BROADCAST_CLASSES", 0)
    result_df = jaccard.jaccard_groups(make_documents_df(spark, rows), cell_sets=5)
    assert_same_rows(result_df, brute_force(rows, jaccard.SimilarityConfig()))


def test_clusters_without_edge_counts_match_brute_force(spark, rows):
    result_df = jaccard.jaccard_groups(
        make_documents_df(spark, rows), count_links=False, cell_sets=5
    )
    assert_same_rows(
        result_df, [row[:3] for row in brute_force(rows, jaccard.SimilarityConfig())]
    )


def test_large_near_duplicate_cluster_needs_about_two_cell_assignments_per_set(
    spark, monkeypatch
):
    assignment_counts = []
    original_links_in = jaccard._links_in
    monkeypatch.setattr(
        jaccard,
        "_links_in",
        lambda *args: assignment_counts.append(args[0].count())
        or original_links_in(*args),
    )
    docs_df = make_documents_df(
        spark, [(n, f"{make_numbered_words(0, 60)} own{n}") for n in range(3000)]
    )
    result_df = jaccard.jaccard_groups(docs_df, count_links=False, cell_sets=32)
    assert_same_rows(result_df, [(n, 57, 0) for n in range(3000)])
    assert sum(assignment_counts) < 2.1 * 3000


def test_skewed_shingle_is_split_across_join_keys(spark):
    buckets_df = spark.range(3000).selectExpr("id", "xxhash64(id) AS shelf")
    postings_df = buckets_df.selectExpr(
        "IF(id < 1000, -1, id) AS shingle", "struct(shelf) AS place"
    )
    key_counts = tuples(
        jaccard._replicate_postings_by_block(postings_df, 100)
        .groupBy("shingle", "own", "other")
        .count()
    )
    hot_key_counts = {
        (block, other_block): count
        for shingle, block, other_block, count in key_counts
        if shingle == -1
    }
    assert (
        set(hot_key_counts) == set(product(range(10), repeat=2))
        and sum(hot_key_counts.values()) == 10 * 1000
    )
    assert max(hot_key_counts.values()) < 140
    assert sorted(row for row in key_counts if row[0] != -1) == [
        (shingle, 0, 0, 1) for shingle in range(1000, 3000)
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (3, make_numbered_words(0, 100)),
        (2, make_numbered_words(1, 101)),
        (2, make_numbered_words(1, 101)),
        (None, make_numbered_words(0, 100)),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (4, None), (5, ""), (6, ""), (7, "alone"), (None, "no id")]
    )
    assert_same_rows(
        jaccard.drop_near_duplicates(docs_df),
        [tuples(docs_df)[index] for index in (1, 4, 5, 6, 7, 8)],
    )


def test_shingle_hash_depends_on_every_byte_of_long_words():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a",
        "a\0",
        "a" * 8,
        "a" * 8 + "\0",
    ]
    assert len(
        {hashes[0] for hashes in shingles.shingle_sets(pa.array(words), 5)}
    ) == len(words)


def test_frequent_shingles_sort_last_despite_high_baseline_counts():
    counts = np.random.default_rng(5).poisson(1e6, shingles.SLICE_COUNTERS)
    counts[:4] += [10**10, 10**8, 10**6, 10**4]
    [total] = shingles._sum_counters(
        iter([shingles._compress_counters(0, counts // 4)] * 4)
    )
    levels = shingles.frequency_levels(
        shingles._decompress_counters(total["counts"][0].as_py())
    )
    assert shingles.rarest_shingles(np.arange(100), levels, 100)[-4:].tolist() == [
        3,
        2,
        1,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_groups(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, larger_data_dir):
    assert_matches_sql(
        jobs.group_similar_documents(spark, larger_data_dir),
        jobs_sql.DOCUMENT_GROUPS,
        larger_data_dir,
    )
