"""Decontamination tests. All benchmark items and documents in this file are synthetic."""

import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabletwin.llm import jobs, jobs_sql
from tabletwin.llm.automaton import build_automaton
from tabletwin.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
    find_leaked_items,
)
from tests.llm.support import make_documents_df, table
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, tuples

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
QUESTION = "Which of the ten naïve rivers, if any, flows north into the sea?"


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def split_words(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def make_ngrams(words, size):
    return [tuple(words[n : n + size]) for n in range(len(words) - size + 1)]


def brute_force(doc_id, text, items, thresholds):
    words = split_words(text)
    hit_indices = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        size = min(
            thresholds.min_words,
            math.ceil(Fraction(str(thresholds.min_coverage)) * len(item)),
        )
        item_ngrams = set(make_ngrams(item, size))
        starts = [
            n
            for n, ngram in enumerate(make_ngrams(words, size))
            if ngram in item_ngrams
        ]
        hit_indices.update(n + offset for n in starts for offset in range(size))
        matched_ids.update([str(item_id)] if starts and item_id is not None else [])
        size = max(longest_match + 1, thresholds.min_words)
        while set(make_ngrams(item, size)) & set(make_ngrams(words, size)):
            longest_match, size = size, size + 1
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    hit_ranges = zip(
        sorted(n for n in hit_indices if n - 1 not in hit_indices),
        sorted(n for n in hit_indices if n + 1 not in hit_indices),
    )
    spans = [
        {"start": word_spans[first][0], "end": word_spans[last][1]}
        for first, last in hit_ranges
    ]
    return (
        doc_id,
        len(words),
        len(hit_indices),
        longest_match,
        sorted(matched_ids),
        spans,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4),
    st.lists(st.lists(st.integers(-1, 2), max_size=90), min_size=1, max_size=3),
)
def test_automaton_tracks_longest_match(items, texts):
    item_ngrams = {
        ngram
        for item in items
        for size in range(1, 13)
        for ngram in make_ngrams(item, size)
    }
    texts = [
        [word if (word,) in item_ngrams else -1 for word in text] for text in texts
    ]
    expected = [
        max(
            size
            for size in range(end + 1)
            if not size or tuple(text[end - size : end]) in item_ngrams
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    automaton, _ = build_automaton(items)
    _, lengths = automaton.stream(
        np.array(sum(texts, []), np.int32), np.cumsum([0, *map(len, texts)])
    )
    assert lengths.tolist() == expected
    assert len(automaton.links) <= 1 + 2 * sum(map(len, items))


def test_match_continues_across_lane_boundaries():
    automaton, _ = build_automaton([range(1_000)])
    assert automaton.stream(np.arange(3, 900), np.array([0, 897]))[1].tolist() == list(
        range(1, 898)
    )


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [
        (MatchThresholds(), 1 << 20),
        (MatchThresholds(6, 0.7), 1 << 20),
        (MatchThresholds(6, 1.0), 700),
    ],
)
def test_contamination_matches_brute_force(spark, limits, shard_bytes):
    rng = random.Random(shard_bytes + limits.min_words)

    def generate_text(num_words):
        vocabulary = ["a", "B", "é", "7🌙"]
        separators = [" ", ", ", "_", "\n"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
        )

    items = [(n, generate_text(rng.randint(4, 25))) for n in range(30)]
    items += [
        (100, items[0][1]),
        items[1],
        (2, generate_text(5)),
        (None, generate_text(4)),
        (31, None),
        (32, " ?! "),
        (33, "lone"),
    ]
    rows = [
        (
            n,
            generate_text(rng.randint(0, 60))
            + rng.choice(items[:30])[1][: n % 3 * 40]
            + generate_text(3),
        )
        for n in range(120)
    ]
    rows += [
        (None, items[3][1]),
        (200, None),
        (201, ""),
        (202, "LONE"),
        (202, "LONE"),
        (203, "É a lone_word"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        limits,
        shard_bytes,
    )
    assert_same_rows(result_df, [brute_force(*row, items, limits) for row in rows])


def test_match_does_not_cross_document_boundaries(spark):
    halves = [(1, " ".join(QUESTION.split()[:7])), (2, " ".join(QUESTION.split()[7:]))]
    result_df = find_contamination(
        make_documents_df(spark, halves).coalesce(1),
        make_benchmark_df(spark, [(1, QUESTION)]),
    )
    assert tuples(result_df.select("n_hit")) == [(0,), (0,)]
    assert "Exchange" not in physical_plan(result_df)


def test_redacts_passages_in_long_texts_and_keeps_clean_rows(spark):
    filler = "Plain wörds, and more of them. " * 40_000
    uppercase_question = QUESTION.encode().upper().decode()
    rows = [
        (1, filler + uppercase_question + " The end."),
        (2, QUESTION),
        (3, None),
        (4, "into the sea"),
    ]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = decontaminate(docs_df, make_benchmark_df(spark, [(1, QUESTION)]))
    assert_same_rows(
        cleaned_df,
        tuples(
            make_documents_df(spark, [(1, filler + "[REMOVED]? The end."), *rows[2:]])
        ),
    )
    assert cleaned_df.columns == docs_df.columns


def test_empty_inputs_produce_no_matches(spark):
    docs_df = make_documents_df(spark, [(1, QUESTION)])
    items_df = make_benchmark_df(spark, [(1, QUESTION)])
    assert tuples(find_contamination(docs_df, items_df.limit(0))) == [
        (1, 13, 0, 0, [], [])
    ]
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    with pytest.raises(ValueError, match="at least one word"):
        MatchThresholds(min_coverage=0)


def test_job_matches_reference_sql(spark, any_data_dir):
    assert_matches_sql(
        jobs.find_benchmark_leaks(spark, any_data_dir),
        jobs_sql.BENCHMARK_LEAKS,
        any_data_dir,
    )


def test_counts_matching_documents_per_benchmark_item(spark):
    items_df = make_benchmark_df(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, "blue whale"),
            (3, "unseen"),
            (4, None),
            (None, "sea"),
        ],
    )
    two_item_text = f"{QUESTION} {QUESTION} A blue whale!"
    docs_df = make_documents_df(
        spark,
        [
            (9, two_item_text),
            (9, two_item_text),
            (5, QUESTION.lower()),
            (None, "Blue, whale"),
            (1, None),
            (2, "sea"),
        ],
    )
    expected = [(1, 3, 5), (2, 3, 9), (3, 0, None), (4, 0, None)]
    assert_same_rows(
        find_leaked_items(find_contamination(docs_df, items_df), items_df), expected
    )
    assert find_leaked_items(
        find_contamination(docs_df, items_df), make_benchmark_df(spark, [])
    ).isEmpty()
