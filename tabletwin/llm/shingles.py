"""Convert documents to sorted sets of hashed word shingles and estimate shingle frequencies in a corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabletwin.llm import arrays
from tabletwin.runtime import input_bytes

SLICE_COUNTERS = 1 << 14
MAX_COUNTERS = 1 << 24
INPUT_BYTES_PER_COUNTER = 128
INPUT_BYTES_PER_REDUCER = 32 << 20
COUNTER_INFO = np.iinfo(np.uint32)
LEVELS_PER_OCTAVE = 2000

_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words yields a single
    shingle, and a text with no words yields none.
    """
    data, offsets = arrays.utf8_bytes(texts)
    starts, lengths = arrays.find_runs(_IS_WORD_BYTE[data], offsets)
    word_hashes = arrays.hash_spans(
        np.frombuffer(data.tobytes().lower(), np.uint8), starts, lengths
    )
    factors = arrays.mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    shingles = sum(
        word_hashes[i : i + num_shingles] * factor for i, factor in enumerate(factors)
    )
    shingles = arrays.mix64(shingles).view(np.int64)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_size:
            return arrays.sorted_distinct(shingles[start : end - shingle_size + 1])
        text_hash = (word_hashes[start:end] * factors[: end - start]).sum(keepdims=True)
        return arrays.mix64(text_hash).view(np.int64)[: end - start]

    bounds = np.searchsorted(starts, offsets).tolist()
    return list(map(get_text_shingles, bounds, bounds[1:]))


def count_shingles(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Count the shingles of all documents in at most ``MAX_COUNTERS`` counters, indexed by the low hash bits.

    Collisions make the counts approximate, but :func:`rarest_shingles` only needs to distinguish common from rare.
    """
    target_counters = max(
        SLICE_COUNTERS, min(MAX_COUNTERS, input_bytes(docs) // INPUT_BYTES_PER_COUNTER)
    )
    num_counters = 1 << (target_counters - 1).bit_length()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for batch in batches:
            for chunk in arrays.iter_chunks(batch["text"]):
                np.add.at(
                    counts,
                    np.concatenate(shingle_sets(batch["text"][chunk], shingle_size))
                    & (num_counters - 1),
                    np.uint32(1),
                )
        yield from (
            _compress_counters(i, part)
            for i, part in enumerate(counts.reshape(-1, SLICE_COUNTERS))
            if part.any()
        )

    schema = "slice int, counts binary"
    num_slices = num_counters // SLICE_COUNTERS
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_slices, max(parallelism, input_bytes(docs) // INPUT_BYTES_PER_REDUCER)
    )
    partial_counts = docs.select("text").mapInArrow(count_partition, schema)
    counters = np.zeros((num_slices, SLICE_COUNTERS), COUNTER_INFO.dtype)
    for slice_id, counts in (
        partial_counts.repartitionById(num_partitions, "slice")
        .mapInArrow(_sum_counters, schema)
        .collect()
    ):
        counters[slice_id] = _decompress_counters(counts)
    return counters.ravel()


def _compress_counters(number: int, counts: np.ndarray) -> pa.RecordBatch:
    """Compress one slice of counters into a single row.

    Most counts are small, which entropy coding exploits but the shuffle codec doesn't.
    """
    saturated = np.minimum(counts, COUNTER_INFO.max).astype(COUNTER_INFO.dtype)
    byte_planes = saturated.view(np.uint8).reshape(SLICE_COUNTERS, -1).T.tobytes()
    compressed = pa.compress(byte_planes, "zstd", asbytes=True)
    return pa.record_batch({"slice": np.int32([number]), "counts": [compressed]})


def _decompress_counters(counts: bytes | pa.Buffer) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(counts, SLICE_COUNTERS * COUNTER_INFO.dtype.itemsize, "zstd"),
        np.uint8,
    )
    return byte_planes.reshape(-1, SLICE_COUNTERS).T.ravel().view(COUNTER_INFO.dtype)


def _sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(SLICE_COUNTERS, np.int64))
    for batch in batches:
        for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] += _decompress_counters(counts.as_buffer())
    yield from map(_compress_counters, totals, totals.values())


def frequency_levels(counters: np.ndarray) -> np.ndarray:
    """Quantize the counters to order-preserving 16-bit levels, for any corpus size.

    In a large corpus, many rare shingles collide in every counter. Only the excess over the minimum count indicates
    a common shingle, so the levels are the logarithm of that excess.
    """
    excess = (counters - counters.min()).astype(np.float32)
    return (np.log2(excess + 1) * LEVELS_PER_OCTAVE).astype(np.uint16)


def rarest_shingles(shingles: np.ndarray, levels: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` rarest of the sorted ``shingles``, using a global order: by frequency level, then by hash."""
    sort_keys = levels[shingles & (len(levels) - 1)].astype(np.int64) << 31 | np.arange(
        len(shingles)
    )
    return shingles[np.sort(sort_keys)[:count] & ((1 << 31) - 1)]
