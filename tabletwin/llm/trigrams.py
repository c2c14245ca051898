"""Build an inverted trigram index and search it with Boolean queries derived from regular expressions.

The method follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and queries are both
lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASS_CHARACTERS = 8
MAX_EXACT_STRINGS = 16
BLOCK_BITS = 6

# Syntax that Python parses differently from Java: nested and intersected classes, \v, and Unicode case folding.
_JAVA_SPECIFIC_SYNTAX = re.compile(r"\[[^\]]*(?:\[|&&)|\\v|\(\?[a-z]*u")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms`` if ``every`` is true, otherwise an OR. Each term is a trigram or a nested query."""

    every: bool
    terms: frozenset[TrigramQuery | str]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.every else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = set(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    # An alternative that requires a strict superset of another's terms is redundant (absorption law).
    minimal = {
        a
        for a in alternatives
        if not any(a.every and b.every and b.terms < a.terms for b in alternatives)
    }
    return (
        minimal.pop() if len(minimal) == 1 else TrigramQuery(False, frozenset(minimal))
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _expand_character_class(
    members: Sequence[tuple[Any, Any]],
) -> set[str] | TrigramQuery:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        code_points += (
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
    is_small_ascii_class = (
        len(code_points) <= MAX_CLASS_CHARACTERS and max(code_points) < 128
    )
    return (
        {chr(code_point).lower() for code_point in code_points}
        if is_small_ascii_class
        else MATCH_ALL
    )


def _analyse_item(opcode: Any, value: Any) -> set[str] | TrigramQuery:
    """Return the exact strings that a regex node matches if there are few, otherwise a query that its matches satisfy."""
    if opcode in (syntax.LITERAL, syntax.IN):
        return _expand_character_class(
            value if opcode is syntax.IN else [(opcode, value)]
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode in (syntax.SUBPATTERN, syntax.ATOMIC_GROUP):
        return _analyse_sequence(value[-1] if opcode is syntax.SUBPATTERN else value)
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        body_info = _analyse_sequence(body)
        if max_repeats == 1 and isinstance(body_info, set):
            return body_info if min_repeats else body_info | {""}
        return _as_query(body_info) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyse_sequence(items: Iterable[tuple[Any, Any]]) -> set[str] | TrigramQuery:
    """Concatenate the exact strings of adjacent regex nodes while the set stays small, otherwise build a query."""
    exact_strings, required = {""}, []
    for item in items:
        item_info = _analyse_item(*item)
        if isinstance(item_info, TrigramQuery):
            exact_strings, required = {""}, [
                *required,
                _as_query(exact_strings),
                item_info,
            ]
        elif len(exact_strings) * len(item_info) > MAX_EXACT_STRINGS:
            exact_strings, required = item_info, [*required, _as_query(exact_strings)]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item_info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def query_for(pattern: str) -> TrigramQuery:
    """Build a query that is satisfied by every text containing a match of ``pattern``.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-specific syntax.
    """
    masked_pattern = re.sub(r"\\[^v]", "_", pattern)
    try:
        return (
            MATCH_ALL
            if _JAVA_SPECIFIC_SYNTAX.search(masked_pattern)
            else _as_query(_analyse_sequence(syntax.parse(pattern)))
        )
    except re.error:
        return MATCH_ALL


def block_of(doc_id: Column) -> Column:
    return F.shiftright(F.coalesce(doc_id.cast("long"), F.lit(0)), BLOCK_BITS)


def bit_of(doc_id: Column) -> Column:
    bit_position = F.pmod(F.coalesce(doc_id, F.lit(0)), F.lit(1 << BLOCK_BITS)).cast(
        "int"
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build ``(trigram, block, bits)`` postings: a bitset of matching documents per block of 64 consecutive ids.

    If ``trigrams`` is omitted, all ASCII trigrams are indexed, so the index can be saved and reused for future rules.
    Rows with the same id share a bit, and a null id shares the bit of id 0, which can only cause false positives.
    """
    doc_id, text = F.col("doc_id"), F.col("text")
    lowercased = docs.select(
        block_of(doc_id).alias("block"),
        bit_of(doc_id).alias("bit"),
        F.lower(text).alias("text"),
    )
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        doc_trigrams = F.filter(
            F.lit(sorted(trigrams)).cast("array<string>"),
            lambda trigram: text.contains(trigram),
        )
    postings = lowercased.select(
        F.explode(doc_trigrams).alias("trigram"), "block", "bit"
    )
    return postings.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bits"))


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Evaluate ``queries`` on the index and return each matching ``block`` with ``candidates``, one bitset per query."""
    trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    column_names = {trigram: f"bits_{i}" for i, trigram in enumerate(trigrams)}

    def compile_term(term: TrigramQuery | str) -> Column:
        if isinstance(term, str):
            return F.col(column_names[term])
        operands = map(compile_term, term.terms)
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.every else a.bitwiseOR(b), operands
        )

    postings = [
        F.bit_or(F.when(F.col("trigram") == trigram, F.col("bits")).otherwise(0)).alias(
            name
        )
        for trigram, name in column_names.items()
    ]
    blocks = (
        index.filter(F.col("trigram").isin(trigrams)).groupBy("block").agg(*postings)
    )
    candidates = blocks.select(
        "block", F.array(*map(compile_term, queries)).alias("candidates")
    )
    return candidates.filter(F.exists("candidates", lambda bits: bits != 0))
