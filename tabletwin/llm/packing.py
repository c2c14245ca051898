"""Pack tokenized documents into training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without Cross-contamination",
2021). Planning needs only the histogram of piece lengths, so its cost is independent of corpus size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.llm import arrays
from tabletwin.llm.columns import row_struct
from tabletwin.llm.tokens import WordwiseTokenizer, read_tokenizer_json
from tabletwin.runtime import broadcast_if_small, materialize_by_column, create_local_df

SEQUENCE_LENGTH = 1024
ID_TYPE = np.dtype("<u4")
TOKENIZE_BYTES = 2 << 20
RANK_BUCKET_PIECES = 1_000_000
MIN_RANK_BUCKETS = 4096
MAX_BROADCAST_BUCKETS = 500_000

Pattern = tuple[tuple[int, int], ...]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``separator_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (token ids encoded as
    little-endian uint32). Null or empty text yields only the separator. Duplicate rows and null ids are preserved.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def tokenize_batch(
        batch: pa.RecordBatch, tokenizer: WordwiseTokenizer
    ) -> pa.RecordBatch:
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], separator_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // max_length)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        start = arrays.ranges(0, piece_counts) * max_length
        length = np.minimum(doc_tokens[doc_indices] - start, max_length)
        buffers = [
            None,
            pa.py_buffer(arrays.offsets_of(length) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        ).cast(pa.binary())
        columns = {
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pieces,
        }
        return pa.record_batch({"doc_id": batch["doc_id"].take(doc_indices), **columns})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordwiseTokenizer(tokenizer_json.value)
            yield from (
                tokenize_batch(batch[chunk], tokenizer)
                for chunk in arrays.iter_chunks(batch["text"], TOKENIZE_BYTES)
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def plan_patterns(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[Pattern, int]]:
    """Return packing patterns of ``(length, num_pieces)`` pairs, each with the number of sequences that use it.

    Lengths are processed in descending order, and each piece goes into the shortest pack with enough capacity.
    Identical packs are tracked as one entry with a count. Pieces that fit no existing pack go into new packs, each
    holding as many as will fit.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def push_packs(
        used_tokens: int,
        pattern: Pattern,
        length: int,
        num_pieces: int,
        num_sequences: int,
    ) -> None:
        if num_sequences and (pattern or num_pieces):
            length_counts = Counter(dict(pattern)) + Counter({length: num_pieces})
            heapq.heappush(
                packs,
                (
                    used_tokens + length * num_pieces,
                    tuple(length_counts.items()),
                    num_sequences,
                ),
            )

    for length in sorted(histogram, reverse=True):
        num_unpacked = histogram[length]
        while num_unpacked and packs and packs[0][0] + length <= max_length:
            used_tokens, pattern, num_sequences = heapq.heappop(packs)
            num_extended = min(num_unpacked, num_sequences)
            push_packs(used_tokens, pattern, length, 1, num_extended)
            push_packs(used_tokens, pattern, length, 0, num_sequences - num_extended)
            num_unpacked -= num_extended
        num_full_packs, remainder = divmod(num_unpacked, max_length // length)
        push_packs(0, (), length, max_length // length, num_full_packs)
        push_packs(0, (), length, remainder, 1)
    return [
        (pattern, num_sequences)
        for _, pattern, num_sequences in sorted(packs, reverse=True)
    ]


def _pattern_slots(patterns: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a rank range of that length's pieces to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in patterns:
        offset = 0
        for length, num_pieces in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + num_pieces * num_sequences, num_pieces, first_sequence, offset
            next_rank[length] += num_pieces * num_sequences
            offset += num_pieces * length
        first_sequence += num_sequences


def _rank_pieces(
    pieces: DataFrame, histogram: Mapping[int, int], bucket_pieces: int
) -> DataFrame:
    """Rank the pieces of each length from 0 in deterministic hash order. Frequent lengths are bucketed to limit skew."""
    spark, bucket_pieces = pieces.sparkSession, min(
        bucket_pieces, 1 + sum(histogram.values()) // MIN_RANK_BUCKETS
    )
    bucket_counts = [
        (length, -(-count // bucket_pieces)) for length, count in histogram.items()
    ]
    bucketed = (
        pieces.select(
            row_struct(pieces), "length", F.xxhash64(F.struct("*")).alias("draw")
        )
        .join(
            F.broadcast(
                create_local_df(spark, bucket_counts, "length bigint, buckets bigint")
            ),
            "length",
        )
        .withColumn("bucket", F.pmod("draw", "buckets"))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", preceding_rows.alias("earlier"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "bucket").orderBy("draw", "row")
        )
        - 1
    )
    with_offsets = bucketed.join(
        broadcast_if_small(offsets, MAX_BROADCAST_BUCKETS), ["length", "bucket"]
    )
    return with_offsets.select(
        "row", "length", (F.col("earlier") + rank_in_bucket).alias("rank")
    )


def pack(
    pieces: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    bucket_pieces: int = RANK_BUCKET_PIECES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``. Every ``length`` must be between 1 and ``max_length``.

    Sequences are numbered from 0 and filled contiguously. Existing ``sequence_id`` and ``offset`` columns are
    overwritten and all others preserved. Duplicate rows get distinct positions, the result is independent of
    partitioning, and empty input gives empty output. The sizes of the collected histogram and the broadcast patterns
    are bounded by ``max_length`` alone.
    """
    pieces = materialize_by_column(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_length}."
        )
    slots = create_local_df(
        pieces.sparkSession,
        _pattern_slots(plan_patterns(histogram, max_length)),
        "length bigint, first_rank bigint, end_rank bigint, pieces bigint, first_sequence bigint, first_offset bigint",
    )
    return (
        _rank_pieces(pieces, histogram, bucket_pieces)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV pieces AS sequence_id",
            "first_offset + (rank - first_rank) % pieces * length AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, max_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``piece_lengths`` and ``ids``.

    Sequences are padded to ``max_length`` unless their token count is a power of two, as those can be batched as is.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    num_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(max_length)
        * ID_TYPE.itemsize
    )
    padded = F.rpad(
        ids, num_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )
