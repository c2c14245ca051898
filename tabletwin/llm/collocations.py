"""Rank collocations: phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.llm.phrases import SHARD_WORDS, frequent_phrases
from tabletwin.runtime import broadcast_if_small, materialize

MIN_COUNT = 100
MAX_WORDS = 5
TOP_K = 2_000
SUBSUMPTION_PERCENT = 100
SCORE_SCALE = 1_000
MAX_BROADCAST_LANGUAGES = 10_000
RANKED_PER_TASK = 10_000


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP_K,
    absorbing_percent: int = SUBSUMPTION_PERCENT,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A phrase's ``score`` is the minimum of ``SCORE_SCALE * count * n_words / (left_count * right_count)`` over its
    split points, using exact integer division; ties go to the first split. A phrase is dropped if a longer frequent
    phrase contains it and accounts for at least ``absorbing_percent`` percent of its occurrences. ``rank`` starts
    at 1 and orders by score descending, then count descending, then phrase in byte order.

    A null language is treated as 'und'. Null and empty texts have no words, texts are never truncated, and duplicate
    rows are counted separately. Empty input returns no rows. Other columns are ignored.
    """
    frequent_df = materialize(frequent_phrases(docs, min_count, max_words, shard_words))
    multiword_df = frequent_df.withColumn("words", F.split("phrase", " ")).filter(
        "size(words) > 1"
    )
    scored_df = materialize(
        _find_weakest_splits(
            _drop_subsumed_phrases(multiword_df, absorbing_percent), frequent_df
        )
    )
    ranked_df = _top_k_per_language(
        scored_df, [F.desc("score"), F.desc("count"), F.asc("phrase")], top
    )
    return ranked_df.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )


def _words(first: str, count: str) -> str:
    return f"array_join(slice(words, {first}, {count}), ' ')"


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases for which one longer phrase accounts for at least ``percent`` percent of the occurrences.

    A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    """
    subphrases_sql = (
        f"array({_words('1', 'size(words) - 1')}, {_words('2', 'size(words)')})"
    )
    extensions_df = phrases.filter("size(words) > 2").selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "count"
    )
    max_counts_df = extensions_df.groupBy("lang", "phrase").agg(
        F.max("count").alias("extended")
    )
    joined_df = phrases.join(max_counts_df.hint("merge"), ["lang", "phrase"], "left")
    return joined_df.filter(f"extended IS NULL OR 100 * extended < {percent} * count")


def _find_weakest_splits(phrases: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each phrase.

    Both sides of the join on ``part`` are materialized so that AQE can split partitions skewed by very common words.
    """
    parts_df = phrases.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "count",
        "cut",
        f"posexplode(array({_words('1', 'cut')}, {_words('cut + 1', 'size(words)')})) AS (side, part)",
    )
    part_counts_df = frequent_df.selectExpr(
        "lang", "phrase AS part", "count AS part_count"
    ).hint("merge")
    word_totals_df = frequent_df.filter("phrase = ''").selectExpr(
        "lang", "count AS n_words"
    )
    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    score_sql = f"({to_decimal('count')} * n_words * {SCORE_SCALE}) DIV ({to_decimal('left_count')} * right_count)"
    return (
        materialize(parts_df)
        .join(part_counts_df, ["lang", "part"])
        .groupBy("lang", "phrase", "count", "cut")
        .agg(
            F.min_by("part_count", "side").alias("left_count"),
            F.max_by("part_count", "side").alias("right_count"),
        )
        .join(broadcast_if_small(word_totals_df, MAX_BROADCAST_LANGUAGES), "lang")
        .groupBy("lang", "phrase", "count", "n_words")
        .agg(
            F.expr(
                f"min(struct({score_sql} AS score, cut, left_count, right_count)) AS weakest"
            )
        )
        .select("lang", "phrase", "count", "n_words", "weakest.*")
    )


def _top_k_per_language(
    scored_df: DataFrame, order: list[Column], top: int
) -> DataFrame:
    """Return the ``top`` rows per language.

    Rows are ranked and pruned in progressively fewer hash buckets, so no task has to sort an entire language.
    """
    num_rows = scored_df.count()
    rows_per_task = max(RANKED_PER_TASK, 4 * top)
    while (num_buckets := -(-num_rows // rows_per_task)) > 1:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase", F.lit(num_buckets)), F.lit(num_buckets))
        ).orderBy(*order)
        scored_df = scored_df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
        num_rows = num_buckets * top
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return scored_df.withColumn("rank", rank).filter(F.col("rank") <= top)
