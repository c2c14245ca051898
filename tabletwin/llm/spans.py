"""Find, format and redact text spans using built-in Spark expressions.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets, with the end exclusive.
None of these expressions shuffles or takes time quadratic in the text length or the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CHUNK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would re-evaluate it per reference."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of steps, doubling the stride each time."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return spans for the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each span includes the matched ``value`` and a ``context`` of up to ``CONTEXT_CHARS`` characters on either side,
    stopping at adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            before = F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            after = gaps[i + 1].substr(1, CONTEXT_CHARS)
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.concat_ws(" ", before, after).alias("context"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), to_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def merge_by_start(spans_by_kind: Sequence[Column]) -> Column:
    """Merge span arrays into one sorted by start, breaking ties in favour of the earlier array."""

    def add_sort_keys(rank: int, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(rank).alias("rank"),
                span.alias("span"),
            ),
        )

    return F.sort_array(
        F.concat(
            *(add_sort_keys(rank, spans) for rank, spans in enumerate(spans_by_kind))
        )
    )["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` in ``text`` with ``[KIND]``. Overlapping spans share the first one's placeholder."""

    def slice_text(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk = (start / CHUNK_CHARS).cast("int")
        last_chunk = (end / CHUNK_CHARS).cast("int")
        joined_chunks = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return joined_chunks.substr(start % CHUNK_CHARS + 1, end - start)

    def replace_spans(sorted_spans: Column, chunks: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(chunks, prev_end, span["start"]), placeholder),
            )

        suffix = text.substr(F.element_at(max_ends, -1) + 1, F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), suffix
        )

    def redact_if_any(sorted_spans: Column) -> Column:
        # Seeking to a character offset in UTF-8 requires a scan, so split the text into indexable chunks.
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)
        inputs = F.struct(
            chunks.alias("chunks"),
            prefix_scan(sorted_spans["end"], F.greatest).alias("covered"),
        )
        redacted = let(
            inputs,
            lambda computed: replace_spans(
                sorted_spans, computed["chunks"], computed["covered"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_any)
