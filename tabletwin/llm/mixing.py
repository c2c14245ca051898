"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Every document has a deterministic sampling hash (``draw``). Each source is repeated for as many full epochs as fit
its target, and the remainder is sampled with a hash threshold. All budgets use the same hashes, so a smaller mix is
a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.llm.columns import row_struct
from tabletwin.runtime import (
    broadcast_if_small,
    materialize,
    materialize_by_column,
    union_all,
)

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10
MAX_BROADCAST_SOURCES = 100_000
PARTITION_ID_SHIFT = 33

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key ``None`` matches the null source."""
    weight_map = F.create_map(
        *(
            F.lit(x)
            for name, w in weights.items()
            if name is not None
            for x in (name, float(w))
        )
    )
    mapped_weight = F.try_element_at(
        weight_map.cast("map<string, double>"), F.col("source")
    )
    weight = F.when(F.col("source").isNull(), F.lit(weights.get(None))).otherwise(
        mapped_weight
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(F.col("source").asc_nulls_last()).withColumn(
            "place", F.monotonically_increasing_id()
        )
        ordered = materialize(ordered).withColumn(
            "part", F.shiftright("place", PARTITION_ID_SHIFT)
        )
        preceding_rows = F.sum("count").over(Window.orderBy("part")) - F.col("count")
        partition_offsets = (
            ordered.groupBy("part")
            .count()
            .select("part", preceding_rows.alias("earlier"))
        )
        rank = F.col("earlier") + F.col("place") % (1 << PARTITION_ID_SHIFT)
        weight = F.lit([float(weight) for weight in weights])[
            (rank % len(weights)).cast("int")
        ]
        return ordered.join(F.broadcast(partition_offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _sampling_columns(seed: int) -> list[Column]:
    """Return a fixed-width, non-null join key for the source, and the document's sampling hash."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - SAMPLE_HASH_BITS
    )
    return [
        F.unhex(F.coalesce(F.md5("source"), F.lit(""))).alias("source_key"),
        sample_hash.alias("draw"),
    ]


def _words_per_weight(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Compute the words per unit of weight by water-filling, redistributing the excess of capped sources to the rest."""
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _compute_source_targets(
    doc_stats: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    source_sizes = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(weight_fn(source_sizes))

    def allocate_budget(budget: float) -> DataFrame:
        allocation = F.col("weight") * _words_per_weight(sources, budget, max_epochs)
        target = F.least(allocation, F.col("source_size") * float(max_epochs)).alias(
            "target"
        )
        return sources.select(
            "source_key", F.lit(float(budget)).alias("budget"), "source_size", target
        )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    return union_all(map(allocate_budget, dict.fromkeys(budgets))).withColumn(
        "epochs", epochs
    )


def _compute_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold whose sample best matches the remaining word target.

    Each pass builds a histogram of word counts by hash prefix and refines only the bucket where the running total
    crosses the target, until that bucket holds a single hash. A window partition contains only the buckets of one
    source, so its size is bounded however large the source is.
    """
    remaining, words = F.col("wanted"), F.col("words")
    remainders = targets.selectExpr(
        "source_key",
        "budget",
        "0L AS bucket",
        "target - epochs * source_size AS wanted",
    )
    unresolved = remainders.filter(remaining > 0)
    prior_words = (
        F.sum(words).over(Window.partitionBy("source_key", "budget").orderBy("bucket"))
        - words
    )
    resolved = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = (
            doc_stats.filter("size > 0")
            .withColumn("bucket", F.shiftright("draw", shift + BUCKET_BITS))
            .join(
                broadcast_if_small(unresolved, MAX_BROADCAST_SOURCES),
                ["source_key", "bucket"],
            )
            .groupBy(
                "source_key",
                "budget",
                "wanted",
                F.shiftright("draw", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        boundary = materialize(
            histogram.withColumn("wanted", remaining - prior_words).filter(
                (remaining >= 0) & (remaining < words)
            )
        )
        threshold = F.col("lowest") + (2 * remaining >= words).cast("long")
        resolved.append(
            boundary.filter("lowest = highest").select(
                "source_key", "budget", threshold.alias("threshold")
            )
        )
        unresolved = boundary.filter("lowest < highest").select(
            "source_key", "budget", "bucket", "wanted"
        )
        if unresolved.isEmpty():
            break
    return union_all(resolved)


def _with_copy_counts(
    rows: DataFrame, doc_stats: DataFrame, targets: DataFrame
) -> DataFrame:
    plan = targets.join(
        _compute_sampling_thresholds(doc_stats, targets),
        ["source_key", "budget"],
        "left",
    )
    extra_copy = F.coalesce(F.col("draw") < F.col("threshold"), F.lit(False)).cast(
        "int"
    )
    planned = rows.join(broadcast_if_small(plan, MAX_BROADCAST_SOURCES), "source_key")
    return planned.withColumn("copies", F.col("epochs") + extra_copy)


def _measure_documents(docs: DataFrame, seed: int) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    return materialize_by_column(
        docs.select("doc_id", "source", size, *_sampling_columns(seed))
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_epochs: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Compute each document's copy count for each of ``budgets``, given as multiples of the corpus word count.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of sources. Each budget is allocated by weight, with every
    source capped at ``max_epochs`` times its size and the excess redistributed to the others. Returns one row per
    document and budget: ``doc_id``, ``source``, ``budget``, ``size``, ``source_size``, ``target`` and ``copies``.
    Documents are never split, so a source deviates from its target by at most half a document.

    Null is treated as a regular source. Null or empty text has size 0, and a source with no words gets target 0.
    Rows with the same id and text share a sampling hash, so they are all counted and sampled together. Long texts are
    counted and sampled without truncation. Empty input gives empty output, and other columns are ignored.
    """
    doc_stats = _measure_documents(docs, seed)
    planned = _with_copy_counts(
        doc_stats,
        doc_stats,
        _compute_source_targets(doc_stats, weight_fn, budgets, max_epochs),
    )
    return planned.select(
        "doc_id", "source", "budget", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_epochs: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Resample ``docs`` according to the copy counts of :func:`plan_mix`, preserving all columns."""
    doc_stats = _measure_documents(docs, seed)
    rows = docs.select(row_struct(docs), *_sampling_columns(seed))
    planned = _with_copy_counts(
        rows,
        doc_stats,
        _compute_source_targets(doc_stats, weight_fn, [budget], max_epochs),
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )
