"""Exact frequent phrase counts using the SON partition algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase that reaches ``min_count`` in the corpus has at least the same relative support in some shard. The first
pass therefore mines each shard in memory, with the support threshold scaled to the shard's size. The union of the
local results contains every frequent phrase, and the second pass counts these candidates over all documents.

Documents are never shuffled. A shard emits each phrase at most once, packed with the others in its bucket, so
common phrases don't cause skew. The first pass shuffles hashes, whose collisions can only add candidates; the
second shuffles the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabletwin.llm import arrays
from tabletwin.llm.words import is_in_byte_set, split_words
from tabletwin.runtime import materialize

# Punctuation and line breaks delimit phrases; spaces and tabs separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
UNKNOWN_LANGUAGE = "und"

SHARD_WORDS = 5_000_000
TEXT_BYTES_PER_BUCKET = 16 << 20
CANDIDATES_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 22

MINED_SCHEMA = "bucket int, slack bigint, slots binary, excess binary"
COUNTED_SCHEMA = "bucket int, lang string, phrases string, counts binary"
PHRASE_SCHEMA = "lang string, phrase string, count bigint"


class _Shard(NamedTuple):
    """A group of complete documents from one task, tokenized and dictionary-encoded.

    Attributes:
        words: The dictionary-encoded words.
        langs: The dictionary-encoded language of each word.
        joined: Whether each word can continue a phrase from the previous word.
        size: The total size of the documents in bytes.
    """

    words: pa.DictionaryArray
    langs: pa.DictionaryArray
    joined: np.ndarray
    size: int

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> _Shard:
        words = split_words(docs["text"], PHRASE_DELIMITERS + WORD_SEPARATORS)
        joined = np.ones(len(words.starts) + 1, bool)
        joined[
            np.searchsorted(
                words.starts,
                np.flatnonzero(is_in_byte_set(words.data, PHRASE_DELIMITERS)),
            )
        ] = False
        joined[words.firsts] = False
        langs = (
            docs["lang"]
            .dictionary_encode()
            .take(np.repeat(np.arange(len(docs)), np.diff(words.firsts)))
        )
        return cls(
            words.spelled.dictionary_encode(), langs, joined[:-1], len(words.data)
        )

    @classmethod
    def merged(cls, parts: list[_Shard]) -> _Shard:
        words, langs, joined, sizes = zip(*parts)
        return cls(
            pa.concat_arrays(words),
            pa.concat_arrays(langs),
            np.concatenate(joined),
            sum(sizes),
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[_Shard]:
    """Split a task's documents into shards, yielding each as soon as it reaches ``shard_words`` words."""
    parts: list[_Shard] = []
    for batch in batches:
        for rows in arrays.iter_chunks(
            batch["text"], min(arrays.CHUNK_BYTES, shard_words)
        ):
            parts.append(_Shard.of(batch[rows]))
            if sum(len(part.words) for part in parts) >= shard_words:
                full_shard, parts = _Shard.merged(parts), []
                yield full_shard
    if parts:
        last_shard, parts = _Shard.merged(parts), []
        yield last_shard


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one length, each stored as a previous-level ``prefix`` and a ``last`` word.

    The prefix of a unigram is its language. ``hashes`` are consistent across shards.
    """

    prefix: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def _hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.utf8_bytes(texts)
    return arrays.hash_spans(data, offsets[:-1], np.diff(offsets))


def _iter_ngram_levels(
    shard: _Shard, max_words: int, predicate: Callable[[_NgramLevel], np.ndarray]
) -> Iterator[_NgramLevel]:
    """Yield the n-grams that satisfy ``predicate``, in order of increasing length.

    Uses Apriori pruning: an n-gram is considered only if both of its (n-1)-grams satisfied the predicate.
    """
    word_ids = shard.words.indices.to_numpy()
    word_hashes = _hash_texts(shard.words.dictionary)
    ends = np.arange(len(word_ids), dtype=np.int32)
    phrase_ids = shard.langs.indices.to_numpy()
    hashes = _hash_texts(shard.langs.dictionary)
    vocab_size = np.int64(max(1, len(word_hashes)))
    for _ in range(max_words):
        phrase_ids, pairs = pd.factorize(
            phrase_ids * vocab_size + word_ids[ends], size_hint=len(word_hashes)
        )
        prefix, last = (part.astype(np.int32) for part in np.divmod(pairs, vocab_size))
        hashes = arrays.mix64(hashes[prefix] * arrays.GOLDEN_GAMMA + word_hashes[last])
        level = _NgramLevel(
            prefix, last, hashes, np.bincount(phrase_ids).astype(np.int32)
        )
        keep_mask = predicate(level)
        level = _NgramLevel(*(field[keep_mask] for field in level))
        yield level
        active = keep_mask[phrase_ids]
        ends = ends[active]
        phrase_ids = (np.cumsum(keep_mask, dtype=np.int32) - 1)[phrase_ids[active]]
        hashes = level.hashes
        can_extend = (ends[1:] == ends[:-1] + 1) & shard.joined[ends[1:]]
        ends = ends[1:][can_extend]
        phrase_ids = phrase_ids[:-1][can_extend]


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _bloom_filter_bits(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each slot, return a hash that selects a word of a blocked Bloom filter and a mask of up to three bits."""
    mixed, one = arrays.mix64(slots), np.uint64(1)
    return (mixed >> 32).astype(np.int64), one << (mixed & 63) | one << (
        mixed >> 6 & 63
    ) | one << (mixed >> 12 & 63)


class _PhraseMiner(NamedTuple):
    """Map and reduce steps of both passes, for a corpus of ``total_bytes`` with phrases hashed into ``buckets``."""

    min_count: int
    max_words: int
    shard_words: int
    total_bytes: int
    buckets: int

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit key per phrase, with its bucket in the high half and its fingerprint in the low half."""
        return (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF

    def mine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mine each shard's locally frequent phrases. A shard's ``slack`` is the highest count it doesn't report."""
        for shard in _iter_shards(batches, self.shard_words):
            slack = max(0, (self.min_count * shard.size - 1) // self.total_bytes)
            bucket_slack = np.full(self.buckets, slack)
            for level in _iter_ngram_levels(
                shard, self.max_words, lambda level: level.counts > slack
            ):
                slots = self.slots(level.hashes)
                order = np.argsort(slots)
                offsets = np.searchsorted(
                    slots[order] >> 32, np.arange(self.buckets + 1, dtype=np.uint64)
                )
                excess = np.minimum(level.counts[order] - slack, self.min_count)
                blocks = {
                    "bucket": np.arange(self.buckets, dtype=np.int32),
                    "slack": bucket_slack,
                    "slots": _pack_binary(slots[order].astype(np.uint32), offsets),
                    "excess": _pack_binary(
                        excess.astype(np.min_scalar_type(self.min_count)), offsets
                    ),
                }
                yield pa.record_batch(blocks).filter(
                    (bucket_slack > 0) | (np.diff(offsets) > 0)
                )
                bucket_slack = np.zeros_like(bucket_slack)

    def unite(self, blocks: pa.Table) -> pa.Table:
        """Merge a bucket's candidates and prune those whose count cannot reach ``min_count``.

        The upper bound assumes that a phrase occurs ``slack`` times in each shard that didn't report it.
        """
        entries = _unpack_binary(blocks["slots"], np.uint32).astype(np.uint64) << 32
        entries |= _unpack_binary(blocks["excess"], np.min_scalar_type(self.min_count))
        entries.sort()
        slots = (entries >> 32).astype(np.int64)
        excess = entries.astype(np.uint32)
        group_starts = np.flatnonzero(np.diff(slots, prepend=-1))
        upper_bounds = (
            np.add.reduceat(excess, group_starts, dtype=np.int64)
            + pc.sum(blocks["slack"]).as_py()
        )
        candidate_slots = (
            slots[group_starts[upper_bounds >= self.min_count]]
            | blocks["bucket"][0].as_py() << 32
        )
        word, bits = _bloom_filter_bits(candidate_slots.view(np.uint64))
        return pa.table({"word": word, "bits": bits.view(np.int64)})

    def recount(
        self, batches: Iterator[pa.RecordBatch], bloom_filter: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-shard counts of the empty phrase and of the phrases that pass ``bloom_filter``."""

        def is_candidate(level: _NgramLevel) -> np.ndarray:
            word, bits = _bloom_filter_bits(self.slots(level.hashes))
            return bloom_filter[word & len(bloom_filter) - 1] & bits == bits

        for shard in _iter_shards(batches, self.shard_words):
            lang_names = shard.langs.dictionary
            vocab = shard.words.dictionary.cast(pa.string())
            lang_ids = np.arange(len(lang_names))
            phrases = pa.repeat("", len(lang_names))
            separator = ""
            word_counts = np.bincount(
                shard.langs.indices.to_numpy(), minlength=len(lang_names)
            )
            yield self._count_blocks(
                lang_names, lang_ids, phrases, _hash_texts(lang_names), word_counts
            )
            for level in _iter_ngram_levels(shard, self.max_words, is_candidate):
                phrases = pc.binary_join_element_wise(
                    phrases.take(level.prefix), vocab.take(level.last), separator
                )
                lang_ids, separator = lang_ids[level.prefix], " "
                yield self._count_blocks(
                    lang_names, lang_ids, phrases, level.hashes, level.counts
                )

    def _count_blocks(
        self,
        lang_names: pa.Array,
        lang_ids: np.ndarray,
        phrases: pa.Array,
        hashes: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Pack newline-delimited phrases and their counts into one row per bucket and language."""
        block_keys = (self.slots(hashes) >> 32).astype(np.int64) << 32 | lang_ids
        order = np.argsort(block_keys, kind="stable")
        block_keys, sizes = np.unique(block_keys, return_counts=True)
        offsets = arrays.offsets_of(sizes)
        return pa.record_batch(
            {
                "bucket": (block_keys >> 32).astype(np.int32),
                "lang": lang_names.take(block_keys & 0xFFFFFFFF),
                "phrases": pc.binary_join(
                    arrays.list_array(phrases.take(order), offsets), "\n"
                ),
                "counts": _pack_binary(counts[order].astype(np.int32), offsets),
            }
        )

    def add_up(self, blocks: pa.Table) -> pa.Table:
        """Sum the partial counts for one bucket and language, and return the phrases that reach ``min_count``."""
        phrases = (
            pc.split_pattern(blocks["phrases"].combine_chunks(), "\n")
            .flatten()
            .dictionary_encode()
        )
        counts = np.zeros(len(phrases.dictionary), np.int64)
        np.add.at(
            counts,
            phrases.indices.to_numpy(),
            _unpack_binary(blocks["counts"], np.int32).astype(np.int64),
        )
        frequent = np.flatnonzero(counts >= self.min_count)
        lang = pa.repeat(blocks["lang"][0], len(frequent))
        return pa.table(
            {
                "lang": lang,
                "phrase": phrases.dictionary.take(frequent),
                "count": counts[frequent],
            }
        )


def _build_bloom_filter(candidates: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the candidates, capped at ``MAX_FILTER_WORDS`` 64-bit words.

    False positives from a saturated filter only cause extra phrases to be counted.
    """
    candidates = materialize(candidates)
    target_size = min(
        MAX_FILTER_WORDS, 1 + candidates.count() // CANDIDATES_PER_FILTER_WORD
    )
    bloom_filter = np.zeros(1 << (target_size - 1).bit_length(), np.int64)
    word_masks = (
        candidates.groupBy(F.col("word") % len(bloom_filter))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom_filter[word_masks.column(0).to_numpy()] = word_masks.column(1).to_numpy()
    return bloom_filter.view(np.uint64)


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return, per ``lang``, every ``phrase`` of up to ``max_words`` words whose ``count`` is at least ``min_count``.

    ASCII letters are lowercased, words are joined by a single space, and overlapping occurrences are all counted.
    The empty phrase is counted once per word, so it gives the word count of each language with a frequent phrase.

    A null language becomes ``UNKNOWN_LANGUAGE``. Null and empty texts have no words, texts are never truncated,
    and duplicate rows are counted separately. Empty input returns no phrases. Other columns are ignored.
    """
    if not 1 <= min_count < 1 << 31 or max_words < 1:
        raise ValueError(
            f"Phrases need a word and a count from 1 to 2^31, not {max_words} and {min_count}"
        )
    texts = docs.selectExpr(f"coalesce(lang, '{UNKNOWN_LANGUAGE}') AS lang", "text")
    sc = docs.sparkSession.sparkContext
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_buckets = max(sc.defaultParallelism, -(-total_bytes // TEXT_BYTES_PER_BUCKET))
    miner = _PhraseMiner(min_count, max_words, shard_words, total_bytes, num_buckets)

    def group_by_bucket(blocks: DataFrame, *keys: str) -> GroupedData:
        return blocks.repartitionById(num_buckets, "bucket").groupBy("bucket", *keys)

    local_candidates = texts.mapInArrow(
        lambda batches: miner.mine(batches), MINED_SCHEMA
    )
    candidates = group_by_bucket(local_candidates).applyInArrow(
        lambda blocks: miner.unite(blocks), "word bigint, bits bigint"
    )
    bloom_filter = sc.broadcast(_build_bloom_filter(candidates))
    partial_counts = texts.mapInArrow(
        lambda batches: miner.recount(batches, bloom_filter.value), COUNTED_SCHEMA
    )
    return group_by_bucket(partial_counts, "lang").applyInArrow(
        lambda blocks: miner.add_up(blocks), PHRASE_SCHEMA
    )
