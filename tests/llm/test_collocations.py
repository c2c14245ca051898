import random
import re
from collections import Counter

import pytest

from tabletwin.llm import collocations, jobs, jobs_sql, phrases
from tabletwin.runtime import create_local_df
from tests.llm.support import table
from tests.support import assert_matches_sql, assert_same_rows, tuples


def make_corpus_df(spark, rows):
    return table(spark, rows, "lang string, text string")


def count_phrases(rows):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            ngrams = (
                words[n : n + size]
                for n in range(len(words))
                for size in range(min(5, len(words) - n) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(ngram)) for ngram in ngrams
            )
    return counts


def brute_force(rows, min_count, top, percent):
    counts = count_phrases(rows)
    frequent = {
        key: count
        for key, count in counts.items()
        if " " in key[1] and count >= min_count
    }
    scored = []
    for (lang, phrase), count in frequent.items():
        containing_counts = [
            n
            for (other_lang, other_phrase), n in frequent.items()
            if other_lang == lang and f" {phrase} " in f" {other_phrase} "
        ]
        if sum(100 * n >= percent * count for n in containing_counts) == 1:
            words, total = phrase.split(" "), counts[lang, ""]
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    total,
                    1000 * count * total // (left * right),
                )
            )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    by_language = (
        [row for row in scored if row[0] == lang][:top]
        for lang in {row[0] for row in scored}
    )
    return [
        (row[0], rank, *row[1:])
        for top_rows in by_language
        for rank, row in enumerate(top_rows, start=1)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = [
        "a",
        "The",
        "É",
        "é",
        "x-y",
        "🌙",
        "￮",
        "New York",
        "as a matter of fact",
        *map(str, range(40)),
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\v", " "]

    def generate_text():
        sampled_words = rng.choices(
            words, [1 / (n + 1) for n in range(len(words))], k=rng.randint(0, 120)
        )
        return "".join(word + rng.choice(separators) for word in sampled_words)

    rows = [
        (rng.choice(["en", "en", "de", "", "und", None]), generate_text())
        for _ in range(300)
    ]
    return (
        rows
        + [rows[0]] * 15
        + [("en", None), ("fr", ""), ("it", "solo"), ("la", "la " * 30_000)]
    )


@pytest.mark.parametrize(
    ("partitions", "shard_words", "min_count"),
    [(1, 10**6, 12), (5, 10**6, 12), (3, 900, 12), (2, 10**6, 300)],
)
def test_frequent_phrases_are_exact_regardless_of_sharding(
    spark, rows, partitions, shard_words, min_count
):
    result_df = phrases.frequent_phrases(
        make_corpus_df(spark, rows).repartition(partitions), min_count, 5, shard_words
    )
    assert_same_rows(
        result_df,
        [
            (*key, count)
            for key, count in count_phrases(rows).items()
            if count >= min_count
        ],
    )


def test_finds_globally_frequent_phrase_that_is_rare_in_each_shard(spark):
    docs_df = spark.range(12, numPartitions=4).selectExpr(
        "'en' AS lang", "'thin ice ' || char(100 + id) AS text"
    )
    assert ("en", "thin ice", 12) in tuples(phrases.frequent_phrases(docs_df, 12, 3))


def test_saturated_filter_does_not_change_results(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_FILTER_WORDS", 1)
    result_df = phrases.frequent_phrases(make_corpus_df(spark, rows), 12, 5)
    assert_same_rows(
        result_df,
        [(*key, count) for key, count in count_phrases(rows).items() if count >= 12],
    )


@pytest.mark.parametrize(("top", "percent"), [(2_000, 100), (10, 70)])
def test_ranking_matches_brute_force(spark, rows, monkeypatch, top, percent):
    monkeypatch.setattr(collocations, "RANKED_PER_TASK", 50)
    result_df = collocations.find_collocations(
        make_corpus_df(spark, rows), 12, top=top, absorbing_percent=percent
    )
    assert_same_rows(result_df, brute_force(rows, 12, top, percent))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total = 10**16 + 1
    left_count = 3 * 10**14 + 7
    right_count = 10**13 + 3
    phrase_count = 10**13 - 11
    counts = [
        ("en", "", total),
        ("en", "a", left_count),
        ("en", "b", right_count),
        ("en", "a b", phrase_count),
    ]
    frequent_df = create_local_df(spark, counts, phrases.PHRASE_SCHEMA)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: frequent_df)
    expected = (
        "en",
        1,
        "a b",
        phrase_count,
        left_count,
        right_count,
        total,
        1000 * phrase_count * total // (left_count * right_count),
    )
    assert tuples(collocations.find_collocations(make_corpus_df(spark, []))) == [
        expected
    ]


@pytest.mark.parametrize("few", [[], [(None, None), ("en", " . ")]])
def test_corpus_without_words_returns_no_phrases(spark, few):
    assert collocations.find_collocations(make_corpus_df(spark, few), 1).isEmpty()


def test_job_matches_reference_sql(spark, larger_data_dir):
    result_df = jobs.mine_collocations(spark, larger_data_dir)
    assert result_df.count() > 10
    assert_matches_sql(result_df, jobs_sql.COLLOCATIONS, larger_data_dir)
