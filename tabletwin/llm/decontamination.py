"""Detect and remove benchmark contamination in training documents.

Texts are compared word by word, ignoring ASCII punctuation, whitespace and ASCII case. Benchmark items are indexed in
suffix automata, and every document is streamed through them. A match counts as contamination once it has ``min_words``
words or covers ``min_coverage`` of an item. An item's shortest qualifying n-grams are called its *windows*.

Documents are not shuffled. A benchmark larger than ``shard_bytes`` is split into shards, which are built on executors
and broadcast one at a time. Each shard costs one pass over the documents.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.llm import arrays, spans
from tabletwin.llm.automaton import ROOT, SuffixAutomaton, build_automaton
from tabletwin.llm.columns import row_struct
from tabletwin.llm.words import Words, split_words
from tabletwin.operators.ordering import running_totals_by_share
from tabletwin.runtime import materialize_by_column, union_all

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SHARD_BYTES = 4 << 20
MAX_HIT_RATIO = 0.5
NO_WINDOW = -1

RANGE_TYPE = "struct<first: bigint, end: bigint>"
FINDING_COLUMNS = (
    f"n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, ranges array<{RANGE_TYPE}>, "
    "spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds at which a match with a benchmark item counts as contamination rather than coincidence."""

    min_words: int = 10
    min_coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                f"A match needs at least one word and a coverage above 0, up to 1: {self}"
            )

    def window_words(self, item_lengths: np.ndarray) -> np.ndarray:
        coverage = Fraction(self.min_coverage).limit_denominator()
        return np.minimum(
            self.min_words,
            -(-item_lengths * coverage.numerator // coverage.denominator),
        )


class _Windows(NamedTuple):
    """An inverted index from a shard's distinct windows to the items that contain them.

    The last entry of ``words`` and ``shorter`` is a sentinel for ``NO_WINDOW``.

    Attributes:
        top: For each automaton state, the longest window that is a suffix of its longest n-gram.
        words: Length of each window in words.
        shorter: For each window, the longest window that is a proper suffix of it.
        offsets: Start of each window's posting list in ``items``.
        items: Concatenated posting lists of item indices.
    """

    top: np.ndarray
    words: np.ndarray
    shorter: np.ndarray
    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls,
        automaton: SuffixAutomaton,
        prefix_states: np.ndarray,
        item_lengths: np.ndarray,
        thresholds: MatchThresholds,
    ) -> _Windows:
        """Build the index from the automaton state after each item word and the word count of each item."""
        item_indices = np.repeat(np.arange(len(item_lengths)), item_lengths)
        window_lengths = thresholds.window_words(item_lengths)[item_indices]
        is_complete = arrays.ranges(1, item_lengths) >= window_lengths
        item_indices = item_indices[is_complete]
        window_lengths = window_lengths[is_complete]
        states = prefix_states[is_complete].astype(np.int64)
        for length in np.unique(window_lengths):
            states[window_lengths == length] = automaton.shortened(
                states[window_lengths == length], length
            )
        keys, window_ids, posting_counts = np.unique(
            states << 32 | window_lengths, return_inverse=True, return_counts=True
        )
        states, window_lengths = np.divmod(keys, 1 << 32)

        window_by_state = np.full(len(automaton.links), NO_WINDOW)
        np.maximum.at(window_by_state, states, np.arange(len(keys)))
        ancestors = np.where(
            window_by_state == NO_WINDOW,
            automaton.links,
            np.arange(len(window_by_state)),
        )
        while ((window_by_state[ancestors] == NO_WINDOW) & (ancestors != ROOT)).any():
            ancestors = ancestors[ancestors]
        longest_windows = window_by_state[ancestors]
        shares_prev_state = np.diff(states, prepend=ROOT) == 0
        suffix_windows = np.where(
            shares_prev_state,
            np.arange(len(keys)) - 1,
            longest_windows[automaton.links[states]],
        )
        postings = item_indices[np.argsort(window_ids)]
        return cls(
            longest_windows,
            np.append(window_lengths, 0),
            np.append(suffix_windows, NO_WINDOW),
            arrays.offsets_of(posting_counts),
            postings,
        )

    def longest_within(
        self, states: np.ndarray, match_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches that end with a window, and the longest such window for each."""
        positions = np.flatnonzero(self.top[states] != NO_WINDOW)
        window_ids = self.top[states[positions]]
        while (too_long := self.words[window_ids] > match_lengths[positions]).any():
            window_ids[too_long] = self.shorter[window_ids[too_long]]
        return positions[window_ids != NO_WINDOW], window_ids[window_ids != NO_WINDOW]

    def holders(
        self, text_indices: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text, item) index pairs where the item contains a matched window or a suffix window of it."""
        pairs = [np.empty(0, np.int64)]
        while len(window_ids):
            text_indices, window_ids = np.divmod(
                arrays.sorted_distinct(text_indices << 32 | window_ids), 1 << 32
            )
            counts = self.offsets[window_ids + 1] - self.offsets[window_ids]
            pairs.append(
                np.repeat(text_indices, counts) << 32
                | self.items[arrays.ranges(self.offsets[window_ids], counts)]
            )
            has_suffix = self.shorter[window_ids] != NO_WINDOW
            text_indices = text_indices[has_suffix]
            window_ids = self.shorter[window_ids[has_suffix]]
        return np.divmod(arrays.sorted_distinct(np.concatenate(pairs)), 1 << 32)


class _BenchmarkShard(NamedTuple):
    """A subset of the benchmark items, indexed for matching against documents."""

    item_ids: pa.Array
    vocabulary: pa.Array
    automaton: SuffixAutomaton
    windows: _Windows

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: pa.Array, thresholds: MatchThresholds
    ) -> _BenchmarkShard:
        words = split_words(texts, SEPARATORS)
        encoded = words.spelled.dictionary_encode()
        sequences = np.split(encoded.indices.to_numpy(), words.firsts[1:-1])
        automaton, prefix_states = build_automaton(
            sequence.tolist() for sequence in sequences
        )
        windows = _Windows.of(
            automaton, prefix_states, np.diff(words.firsts), thresholds
        )
        return cls(item_ids, encoded.dictionary, automaton, windows)

    def as_arrays(self) -> tuple:
        """Convert the shard to plain tuples so executors can deserialize it without this package installed."""
        return (
            self.item_ids,
            self.vocabulary,
            tuple(self.automaton),
            tuple(self.windows),
        )

    @classmethod
    def from_arrays(
        cls, item_ids: pa.Array, vocabulary: pa.Array, automaton: tuple, windows: tuple
    ) -> _BenchmarkShard:
        return cls(
            item_ids, vocabulary, SuffixAutomaton(*automaton), _Windows(*windows)
        )

    def findings(
        self, texts: pa.Array, prior_ranges: pa.Array, min_words: int
    ) -> pa.StructArray:
        """Return a ``FINDING_COLUMNS`` struct for each text. Words in ``prior_ranges`` also count as hits."""
        words = split_words(texts, SEPARATORS)
        word_ids = pc.index_in(words.spelled, self.vocabulary).fill_null(-1).to_numpy()
        states, match_lengths = self.automaton.stream(word_ids, words.firsts)
        positions, window_ids = self.windows.longest_within(states, match_lengths)
        longest_match = np.zeros(len(texts), np.int64)
        np.maximum.at(
            longest_match,
            words.text_of(positions),
            match_lengths[positions] * (match_lengths[positions] >= min_words),
        )
        text_indices, item_indices = self.windows.holders(
            words.text_of(positions), window_ids
        )

        text_offsets = np.repeat(
            words.firsts[:-1],
            pc.list_value_length(prior_ranges).fill_null(0).to_numpy(),
        )
        starts, ends = (
            text_offsets + bounds.to_numpy()
            for bounds in prior_ranges.flatten().flatten()
        )
        hits = _merge_hit_ranges(
            words,
            np.append(starts, positions + 1 - self.windows.words[window_ids]),
            np.append(ends, positions + 1),
        )
        fields = {
            "n_words": np.diff(words.firsts),
            "n_hit": hits.counts,
            "longest_match": longest_match,
            "item_ids": _group_by_text(
                self.item_ids.take(item_indices), text_indices, len(texts)
            ),
            "ranges": hits.ranges,
            "spans": hits.spans,
        }
        return pa.record_batch(fields).to_struct_array()


class _Hits(NamedTuple):
    """The matched word count and matched passages of each text, as word ranges and as code point spans."""

    counts: np.ndarray
    ranges: pa.ListArray
    spans: pa.ListArray


def _merge_hit_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> _Hits:
    """Merge overlapping or adjacent word ranges within each text."""
    size = len(words.starts) + 1
    num_texts = len(words.firsts) - 1
    is_hit = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        > 0
    )
    starts, lengths = arrays.find_runs(is_hit, words.firsts)
    text_indices = words.text_of(starts)
    last_indices = starts + lengths - 1
    relative_starts = starts - words.firsts[text_indices]
    ranges = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["first", "end"]
    )
    byte_bounds = (
        words.starts[starts],
        words.starts[last_indices] + words.lengths[last_indices],
    )
    code_point_bounds = [
        words.code_points_before(offsets, text_indices).astype(np.int32)
        for offsets in byte_bounds
    ]
    return _Hits(
        np.bincount(text_indices, lengths, num_texts).astype(np.int64),
        _group_by_text(ranges, text_indices, num_texts),
        _group_by_text(
            pa.StructArray.from_arrays(code_point_bounds, ["start", "end"]),
            text_indices,
            num_texts,
        ),
    )


def _group_by_text(
    values: pa.Array, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    return arrays.list_array(
        values, np.searchsorted(text_indices, np.arange(num_texts + 1))
    )


def _build_shards(
    benchmark: DataFrame, thresholds: MatchThresholds, shard_bytes: int
) -> DataFrame:
    """Return one row per ``shard`` with its pickled ``arrays``, covering up to ``shard_bytes`` of text plus one item."""

    def build_shard(key: tuple[pa.Scalar, ...], items: pa.Table) -> pa.Table:
        shard = _BenchmarkShard.of(
            items["item_id"].combine_chunks(),
            items["text"].combine_chunks(),
            thresholds,
        )
        return pa.table(
            {"shard": [key[0].as_py()], "arrays": [pickle.dumps(shard.as_arrays())]}
        )

    items_df = benchmark.filter("text != ''").selectExpr(
        "string(item_id) AS item_id", "text", "octet_length(text) AS size"
    )
    hash_fraction_sql = f"shiftrightunsigned(xxhash64(item_id, text), 11) / {2**53}D"
    running_totals_df = running_totals_by_share(
        items_df, hash_fraction_sql, "item_id", "size", items_df.count()
    )
    sharded_df = running_totals_df.selectExpr(
        f"size_before DIV {shard_bytes} AS shard", "item_id", "text"
    )
    return materialize_by_column(
        sharded_df.groupBy("shard").applyInArrow(
            build_shard, "shard bigint, arrays binary"
        )
    )


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside the columns in ``FINDING_COLUMNS``."""
    sc = docs.sparkSession.sparkContext
    shards_df = _build_shards(benchmark, thresholds, shard_bytes)

    def match_shard(
        shard_id: int | None, text_col: str, prior_ranges: Column
    ) -> Column:
        if shard_id is None:
            shard_broadcast = sc.broadcast(
                _BenchmarkShard.of(
                    *[pa.array([], pa.string())] * 2, thresholds
                ).as_arrays()
            )
        else:
            shard_broadcast = sc.broadcast(
                pickle.loads(shards_df.filter(f"shard = {shard_id}").first()["arrays"])
            )

        @F.arrow_udf(FINDING_COLUMNS)
        def scan(texts: pa.Array, ranges: pa.Array) -> pa.Array:
            shard = _BenchmarkShard.from_arrays(*shard_broadcast.value)
            results = [
                shard.findings(texts[chunk], ranges[chunk], thresholds.min_words)
                for chunk in arrays.iter_chunks(texts)
            ]
            return pa.concat_arrays(results)

        return scan.asNondeterministic()(text_col, prior_ranges).alias("found")

    def find_shard_hits(shard_id: int) -> DataFrame:
        matched_df = docs.select(
            "text", match_shard(shard_id, "text", null_ranges)
        ).filter("found.n_hit > 0")
        hits_df = matched_df.selectExpr(
            "sha2(text, 256) AS digest",
            "found.longest_match",
            "found.item_ids",
            "found.ranges",
        )
        return materialize_by_column(hits_df.dropDuplicates(["digest"]))

    *prior_shard_ids, last_shard_id = [
        shard_id for (shard_id,) in shards_df.select("shard").collect()
    ] or [None]
    rows_df = docs.select(row_struct(docs))
    null_ranges = F.lit(None).cast(f"array<{RANGE_TYPE}>")
    if not prior_shard_ids:
        return rows_df.select(
            "row", match_shard(last_shard_id, "row.text", null_ranges)
        ).select("row", "found.*")
    prior_hits_df = (
        union_all(map(find_shard_hits, prior_shard_ids))
        .groupBy("digest")
        .agg(
            F.expr("max(longest_match) AS longest_match"),
            *(
                F.expr(f"flatten(collect_list({column})) AS {column}")
                for column in ("item_ids", "ranges")
            ),
        )
    )
    joined_df = rows_df.join(
        materialize_by_column(prior_hits_df),
        F.expr("sha2(row.text, 256) = digest"),
        "left",
    )
    return joined_df.select(
        "*", match_shard(last_shard_id, "row.text", F.col("ranges"))
    ).selectExpr(
        "row",
        *(f"found.{column}" for column in ("n_words", "n_hit", "ranges", "spans")),
        "greatest(found.longest_match, longest_match) AS longest_match",
        "concat(found.item_ids, coalesce(item_ids, array())) AS item_ids",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table with ``item_id`` and ``text`` columns.

    Returns ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a window; ``longest_match``, the length
    of the longest n-gram shared with a single item, or 0 if below ``min_words``; ``item_ids``, the sorted, distinct
    string IDs of the items with a matching window; and ``spans``, the matched passages as code point offsets.

    Null and empty texts have no words and, as benchmark items, no windows. Texts are never truncated. Duplicate
    documents and those with a null ID each get their own row. All items that share a window are listed; an item with
    a null ID still matches but is not listed. An empty benchmark matches nothing. Other columns are ignored.
    """
    return _with_findings(
        docs.select("doc_id", "text"), benchmark, thresholds, shard_bytes
    ).selectExpr(
        "row.doc_id",
        "n_words",
        "n_hit",
        "longest_match",
        "sort_array(array_distinct(array_compact(item_ids))) AS item_ids",
        "spans",
    )


def find_leaked_items(findings: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Aggregate :func:`find_contamination` ``findings`` by item, so a model can be evaluated on unseen items only.

    Each distinct ``item_id`` in ``benchmark`` gets ``n_docs``, the number of documents containing one of its windows,
    and ``first_doc_id``, the smallest of their IDs; an uncontaminated item gets 0 and null. Map-side aggregation
    reduces even a heavily quoted item to one row per task. Duplicate documents are counted separately, items with a
    null ID are dropped, and an empty benchmark returns no rows. Other columns are ignored.
    """
    docs_by_item = findings.selectExpr("explode(item_ids) AS item", "doc_id").groupBy(
        "item"
    )
    doc_counts_df = docs_by_item.agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id")
    )
    items_df = (
        benchmark.select("item_id")
        .dropna()
        .distinct()
        .withColumn("item", F.col("item_id").cast("string"))
    )
    return items_df.join(doc_counts_df, "item", "left").selectExpr(
        "item_id", "coalesce(n_docs, 0) AS n_docs", "first_doc_id"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_ratio: float = MAX_HIT_RATIO,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``docs`` with the spans from :func:`find_contamination` replaced by ``[REMOVED]``.

    The placeholder prevents the words on either side of a span from forming a new match. Documents whose fraction of
    matched words exceeds ``max_hit_ratio`` are dropped. Clean rows, null texts and all other columns are unchanged.
    """
    findings_df = _with_findings(docs, benchmark, thresholds, shard_bytes)
    labeled_spans = F.transform(
        "spans", lambda span: span.withField("kind", F.lit("removed"))
    )
    columns = {name: F.col(f"row.{quoted(name)}") for name in docs.columns}
    columns["text"] = spans.redact_spans(columns["text"], labeled_spans)
    filtered_df = findings_df.filter(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))
