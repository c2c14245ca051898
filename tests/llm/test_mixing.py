import random
from collections import Counter

import numpy as np
import pytest

from tabletwin.llm import jobs, mixing
from tests.llm.support import assert_no_python_udfs, table, split_words
from tests.support import assert_same_rows, frame, read_pandas_table, tuples

SCHEMA = "doc_id bigint, text string, source string"
CYCLIC_WEIGHTS = mixing.cyclic_weights([3, 1, 2])


def compute_targets(rows, budget):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (budget * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2.0 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(plan_pdf, rows, budget):
    assert sorted(plan_pdf["size"]) == sorted(
        len(split_words(text)) for _, text, _ in rows
    )
    for source, target in compute_targets(rows, budget).items():
        source_pdf = plan_pdf[
            plan_pdf.source.isna() if source is None else plan_pdf.source == source
        ]
        assert (
            np.allclose(source_pdf.target, target)
            and (source_pdf.source_size == source_pdf["size"].sum()).all()
        )
        assert (
            abs(source_pdf["size"] @ source_pdf.copies - target)
            <= source_pdf["size"].max() / 2 + 1e-6
        )
        assert source_pdf.copies.max() <= 2 and np.ptp(source_pdf.copies) <= 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "B", "a", "", "\uff5a", "😀", None], [60, 10, 10, 4, 1, 8, 7], k=4000
    )
    random_rows = [
        (n, "w\u00a0é\t" * rng.randint(0, 30), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "a"),
        (-2, "", "silent"),
        (None, "no id", "a"),
        (-3, "twice", "B"),
        (-3, "twice", "B"),
    ]
    return [*random_rows, *edge_cases, (-4, "long " * 20_000, "long")]


def test_sources_meet_targets_and_copies_are_monotonic_in_budget(
    spark, rows, as_if_large
):
    budgets = [0.0, 0.3, 1.5, 5.0]
    plan_pdf = frame(
        mixing.plan_mix(table(spark, rows, SCHEMA), CYCLIC_WEIGHTS, budgets)
    )
    for budget in budgets:
        assert_meets_targets(plan_pdf[plan_pdf.budget == budget], rows, budget)
    copies = plan_pdf.pivot_table("copies", "doc_id", "budget")
    assert (np.diff(copies) >= 0).all() and not copies[0.0][
        plan_pdf.groupby("doc_id")["size"].max() > 0
    ].any()


def test_threshold_sampling_matches_sort_based_selection(spark, rows):
    docs_df = table(spark, [row for row in rows if row[0] != -3], SCHEMA)
    sorted_rows = tuples(
        docs_df.select(
            "doc_id", "text", "source", mixing._sampling_columns(42)[1]
        ).orderBy("draw")
    )
    expected = []
    for source, target in compute_targets(
        [row[:3] for row in sorted_rows], 1.2
    ).items():
        sizes = {
            doc_id: len(split_words(text))
            for doc_id, text, doc_source, _ in sorted_rows
            if doc_source == source and split_words(text)
        }
        epochs, remaining = divmod(target, sum(sizes.values()) or 1)
        for doc_id, size in sizes.items():
            expected.append((doc_id, int(epochs) + (2 * remaining >= size)))
            remaining -= size
    assert_same_rows(
        mixing.plan_mix(docs_df, CYCLIC_WEIGHTS, [1.2])
        .where("size > 0")
        .select("doc_id", "copies"),
        expected,
    )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(
    spark, rows, monkeypatch
):
    docs_df = table(spark, rows, SCHEMA)
    planned_copies = tuples(
        mixing.plan_mix(docs_df, CYCLIC_WEIGHTS, [1.5]).select("doc_id", "copies")
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    rows_by_id = {row[0]: row for row in tuples(docs_df)}
    expected = [
        rows_by_id[doc_id] for doc_id, copies in planned_copies for _ in range(copies)
    ]
    assert_same_rows(mixing.mix(docs_df.repartition(5), CYCLIC_WEIGHTS, 1.5), expected)


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = table(
        spark, [(n, "word", ["a", None, "b"][n % 3]) for n in range(300)], SCHEMA
    )
    mixed_df = mixing.mix(docs_df, mixing.named_weights({"a": 4, None: 1}), 0.5)
    assert_same_rows(mixed_df.groupBy("source").count(), [("a", 120), (None, 30)])


def test_empty_input_returns_no_rows(spark):
    assert mixing.plan_mix(table(spark, [], SCHEMA), CYCLIC_WEIGHTS, [1.5]).isEmpty()


def test_job_mixes_corpus_without_python_udfs(spark, larger_data_dir):
    docs_pdf = read_pandas_table(larger_data_dir, "documents")
    result_df = jobs.mix_sources(spark, larger_data_dir)
    plan_pdf = frame(result_df)
    assert_meets_targets(
        plan_pdf, list(zip(docs_pdf.doc_id, docs_pdf.text, docs_pdf.source)), 1.5
    )
    assert (plan_pdf.taken == plan_pdf["size"] * plan_pdf.copies).all()
    assert_no_python_udfs(result_df)
