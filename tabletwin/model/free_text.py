"""Generate synthetic free text that resembles the source without exposing rare content.

A word, n-gram or full text is *frequent* if it has at least ``min_support`` distinct owners. The model is a
variable-order Markov chain over frequent n-grams: each state is the most specific frequent combination of the last
four words and the position in the text. Each word takes two hops, first to the context in which it is frequent and
then to the word itself, so no edge reveals more than a frequent n-gram. Edges are weighted by source row count, which
preserves word and bigram frequencies. Rare words are dropped.

Edges are stored in a DataFrame. Each covers an interval of cumulative weight, and a state spans the intervals of its
outgoing edges. A random walk samples a weight offset (``ticket``) within its state and looks up the matching edge,
either among the highest-weight edges, which are broadcast, or through a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws, draw_uniforms
from tabletwin.functions.sql import quoted, explode_records
from tabletwin.functions.values import get_type_family
from tabletwin.model.reshaping import GeneratedTables, Reshaped
from tabletwin.operators.expansion import join_intervals
from tabletwin.operators.ordering import running_totals
from tabletwin.operators.skew import lookup
from tabletwin.runtime import (
    broadcast_if_small,
    run_concurrently,
    for_each,
    materialize,
    materialize_by_column,
    range_df,
    estimate_num_partitions,
    get_session,
    spread,
    union_all,
)

FreeTextColumns = Mapping[str, Sequence[str]]

MIN_SUPPORT = 5
WORD_PATTERN = r"r'[^ \t\r\n]+'"
START_STATE = "(-9223372036854775807L - 1)"
HOPS_PER_WORD = 2
MAX_BROADCAST_GRAMS = 2_000_000
MAX_RESIDENT_EDGES = 400_000
MAX_RESIDENT_BYTES = 64
MAX_STACKED_ROUNDS = 32
# Retry limits for replacing a rare text: first resample the last word, then keep progressively shorter prefixes.
MAX_SUFFIX_ATTEMPTS = 16
MAX_REWRITE_ATTEMPTS = 16
# Smaller batches of attempts don't justify the overhead of a separate pass.
MIN_TRIES_PER_PASS = 200_000
MAX_BROADCAST_TICKETS = 20_000


@dataclass(frozen=True)
class TextModel:
    """Markov chain fitted to one text column.

    Attributes:
        table: Table name.
        column: Text column name.
        holders: Columns that identify a row's owner. If empty, each row counts as a distinct owner.
        min_support: Minimum number of distinct owners for an n-gram or text to be frequent.
        rows: Source row count.
        filled: Non-null row count, which is also the total weight of the start state.
        longest: Word count of the longest source text.
        edges: One row per edge, with its weight interval (``_start``, ``_size``), the text it emits (``_piece``) and
            the weight interval of its target state (``_first``, ``_total``), which is empty for a terminal state.
        edge_count: Number of edges.
        tickets: Total weight of all edges.
    """

    table: str
    column: str
    holders: list[str]
    min_support: int
    rows: int
    filled: int
    longest: int
    edges: DataFrame
    edge_count: int
    tickets: int

    def restore(self, generated: GeneratedTables) -> DataFrame:
        """Generate the text column. If the source table is provided, resample texts that match a rare source text."""
        (rows, count), draws = generated.tables[self.table], RandomDraws(
            generated.seed, f"{self.table}.{self.column}", "_row"
        )
        # Sampling only needs the row index, which keeps the other columns out of materialized intermediate results.
        row_ids = range_df(rows.sparkSession, count, "_row")
        sampler = _MarkovSampler(self)
        non_null_ids = row_ids.filter(
            f"{draws.uniform('null')} * {self.rows} < {self.filled}"
        )
        texts = sampler.walk(non_null_ids, draws.bits("text"))
        if generated.real is not None:
            owners = _collect_text_owners(
                generated.real[self.table], self.column, self.holders, self.min_support
            )
            rare_df = materialize(
                owners.filter(f"size(holders) < {self.min_support}").selectExpr(
                    "digest AS _digest"
                )
            )
            texts = _replace_rare_texts(texts, rare_df, sampler, draws)
        return rows.join(
            texts.selectExpr("_row", f"_text AS {quoted(self.column)}").hint("merge"),
            "_row",
            "left",
        )


class _MarkovSampler:
    """Samples random walks, resolving the highest-weight edges from a broadcast and all others with a join per hop."""

    def __init__(self, model: TextModel) -> None:
        self._model = model
        eligible = model.edges.filter(f"octet_length(_piece) <= {MAX_RESIDENT_BYTES}")
        top_edges = (
            eligible.orderBy(F.desc("_size"), "_start")
            .limit(MAX_RESIDENT_EDGES)
            .toArrow()
            .sort_by("_start")
        )
        self._has_all_edges = len(top_edges) == model.edge_count
        edges_bc = model.edges.sparkSession.sparkContext.broadcast(top_edges)
        max_hop = HOPS_PER_WORD * model.longest

        def advance_batch(*columns: pa.Array) -> pa.Array:
            return _advance(
                edges_bc.value,
                max_hop,
                *(np.array(column, np.int64) for column in columns),
            )

        self._advance = F.arrow_udf(
            advance_batch, "text string, hop bigint, ticket bigint"
        ).asNondeterministic()

    def walk(
        self,
        rows: DataFrame,
        seed: str,
        suffix_seed: str = "0L",
        switch_hop: str = f"{2**62}L",
    ) -> DataFrame:
        """Add a sampled ``_text`` and its hop count, ``_hop``. Use ``suffix_seed`` from ``switch_hop`` onward."""
        model = self._model
        input_columns = list(map(quoted, rows.columns))
        completed = []
        active = rows.selectExpr(
            "*",
            "'' AS _text",
            "0L AS _hop",
            "0L AS _first",
            f"{model.filled}L AS _total",
        )
        while True:
            walk_col = self._advance(
                *map(F.expr, (seed, suffix_seed, switch_hop)),
                "_hop",
                "_first",
                "_total",
            )
            advanced = active.withColumn("_walk", walk_col).selectExpr(
                *input_columns,
                "_text || _walk.text AS _text",
                "_walk.hop AS _hop",
                "_walk.ticket AS _ticket",
            )
            if self._has_all_edges:
                return advanced.drop("_ticket")
            advanced = materialize_by_column(advanced)
            completed.append(advanced.filter("_ticket < 0").drop("_ticket"))
            pending = advanced.filter("_ticket >= 0")
            if not (count := pending.count()):
                return union_all(completed)
            completed = (
                completed
                if len(completed) < MAX_STACKED_ROUNDS
                else [completed[0], materialize(union_all(completed[1:]))]
            )
            active = self._with_edges(pending, count).selectExpr(
                *input_columns,
                "_text || _piece AS _text",
                "_hop + 1 AS _hop",
                "_first",
                "_total",
            )

    def _with_edges(self, pending: DataFrame, count: int) -> DataFrame:
        """Join the ``count`` pending walks to their sampled edges. When few remain, avoid shuffling the edge table."""
        model = self._model
        if count > MAX_BROADCAST_TICKETS:
            edge_stats = {"total": model.tickets, "count": model.edge_count}
            return join_intervals(
                pending, "_ticket", model.edges, "_start", "_size", **edge_stats
            )
        offsets = np.unique(pending.select("_ticket").toArrow()[0].to_numpy())

        def match_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for edges in batches:
                starts = edges["_start"].to_numpy()
                lower, upper = np.searchsorted(
                    offsets, [starts, starts + edges["_size"].to_numpy()]
                )
                edge_idx = np.repeat(np.arange(len(edges)), upper - lower)
                pos = (
                    lower[edge_idx]
                    + np.arange(len(edge_idx))
                    - np.searchsorted(edge_idx, edge_idx)
                )
                yield edges.select(["_piece", "_first", "_total"]).take(
                    edge_idx
                ).append_column("_ticket", offsets[pos])

        matched = model.edges.mapInArrow(
            match_edges, "_piece string, _first bigint, _total bigint, _ticket bigint"
        )
        return pending.join(matched.hint("merge"), "_ticket")


def _advance(
    edges: pa.Table,
    max_hop: int,
    seeds: np.ndarray,
    suffix_seeds: np.ndarray,
    switch_hops: np.ndarray,
    hops: np.ndarray,
    state_starts: np.ndarray,
    state_sizes: np.ndarray,
) -> pa.StructArray:
    """Advance a batch of walks until each terminates or samples an offset (``ticket``) not covered by ``edges``."""
    starts, sizes, next_starts, next_sizes = (
        edges[c].to_numpy() for c in ("_start", "_size", "_first", "_total")
    )
    ends = np.append(starts + sizes, 0)
    pending_offsets = np.full(len(seeds), -1)
    active = np.arange(len(seeds))
    traversed = [np.empty((2, 0), np.int64)]
    while len(active := active[(state_sizes[active] > 0) & (hops[active] <= max_hop)]):
        seed = np.where(
            hops[active] < switch_hops[active], seeds[active], suffix_seeds[active]
        ).view(np.uint64)
        offsets = state_starts[active] + (
            draw_uniforms(seed, hops[active]) * state_sizes[active]
        ).astype(np.int64)
        edge_idx = np.searchsorted(starts, offsets, side="right") - 1
        is_matched = offsets < ends[edge_idx]
        pending_offsets[active[~is_matched]] = offsets[~is_matched]
        active = active[is_matched]
        edge_idx = edge_idx[is_matched]
        traversed.append(np.stack([active, edge_idx]))
        hops[active], state_starts[active], state_sizes[active] = (
            hops[active] + 1,
            next_starts[edge_idx],
            next_sizes[edge_idx],
        )
    walk_ids, edge_ids = np.hstack(traversed)
    list_offsets = np.append(
        0, np.bincount(walk_ids, minlength=len(seeds)).cumsum()
    ).astype(np.int32)
    fragments = (
        edges["_piece"]
        .take(edge_ids[np.argsort(walk_ids, kind="stable")])
        .combine_chunks()
    )
    texts = pc.binary_join(pa.ListArray.from_arrays(list_offsets, fragments), "")
    return pa.StructArray.from_arrays(
        [texts, hops, pending_offsets], ["text", "hop", "ticket"]
    )


def _replace_rare_texts(
    written: DataFrame, rare_df: DataFrame, sampler: _MarkovSampler, draws: RandomDraws
) -> DataFrame:
    """Replace each text whose ``_digest`` is in ``rare_df`` with the valid candidate closest in length, or null.

    Preserving the length and as much of the prefix as possible avoids biasing replacements toward other kinds of text.
    """
    digest = F.xxhash64("_text")
    flags = rare_df.selectExpr("*", "true AS _rare")
    flagged = materialize(
        lookup(
            materialize(written.withColumn("_digest", digest)), flags, "_digest"
        ).drop("_digest")
    )
    valid = flagged.filter("_rare IS NULL").drop("_rare")
    collisions = flagged.filter("_rare").drop("_rare", "_text")
    if not (count := collisions.count()):
        return valid
    return valid.drop("_hop").unionByName(
        _select_best_replacements(collisions, count, rare_df, sampler, draws)
    )


def _select_best_replacements(
    collisions: DataFrame,
    count: int,
    rare_df: DataFrame,
    sampler: _MarkovSampler,
    draws: RandomDraws,
) -> DataFrame:
    """Return the valid ``_text`` closest in length for each of the ``count`` rows, breaking ties by earliest attempt.

    Attempts run in batches. A valid exact-length match can't be improved on, so those rows skip later batches.
    """
    prefix_fraction = (
        f"least(1, 1 - (_try - {MAX_SUFFIX_ATTEMPTS}) / {MAX_REWRITE_ATTEMPTS // 2})"
    )
    switch_hop = f"bigint((_old_hops - 1 - {HOPS_PER_WORD}) * {prefix_fraction})"
    pending = collisions.selectExpr("_row", "_hop AS _old_hops")
    resolved = []
    num_attempts = 0
    while count and num_attempts < MAX_SUFFIX_ATTEMPTS + MAX_REWRITE_ATTEMPTS:
        batch_size = min(
            MAX_SUFFIX_ATTEMPTS + MAX_REWRITE_ATTEMPTS - num_attempts,
            max(2, num_attempts, MIN_TRIES_PER_PASS // count),
        )
        partitioned = pending.select("_row", "_old_hops").repartition(
            estimate_num_partitions(rare_df.sparkSession, count * batch_size), "_row"
        )
        attempts = partitioned.selectExpr(
            "*",
            f"explode(sequence({num_attempts + 1}, {num_attempts + batch_size})) AS _try",
        )
        candidates = sampler.walk(
            attempts,
            draws.bits("text"),
            draws.per("_row, _try").bits("again"),
            switch_hop,
        )
        valid = lookup(
            materialize(candidates.withColumn("_digest", F.xxhash64("_text"))),
            rare_df,
            "_digest",
            "left_anti",
        )
        scored = valid.selectExpr(
            "_row",
            "_old_hops",
            "struct(abs(_hop - _old_hops) AS miss, _try, _text) AS _best",
        )
        best = materialize(
            union_all([pending, scored])
            .groupBy("_row", "_old_hops")
            .agg(F.expr("min(_best) AS _best"))
        )
        resolved.append(best.filter("_best.miss <=> 0"))
        pending = best.filter("NOT _best.miss <=> 0")
        num_attempts = num_attempts + batch_size
        count = pending.count()
    return union_all([*resolved, pending]).select("_row", "_best._text")


def _collect_text_owners(
    df: DataFrame, column: str, owner_columns: Sequence[str], min_support: int
) -> DataFrame:
    """Return each text's ``digest`` with up to ``min_support`` distinct owners, enough for any support check."""
    owner_sql = (
        f"xxhash64({', '.join(map(quoted, owner_columns))})"
        if owner_columns
        else "monotonically_increasing_id()"
    )
    return (
        df.filter(f"{quoted(column)} IS NOT NULL")
        .selectExpr(f"xxhash64({quoted(column)}) AS digest", f"{owner_sql} AS holder")
        .distinct()
        .withColumn(
            "place", F.expr("row_number() OVER (PARTITION BY digest ORDER BY holder)")
        )
        .filter(f"place <= {min_support}")
        .groupBy("digest")
        .agg(F.collect_list("holder").alias("holders"))
    )


def _position_bucket_sql(position: str) -> str:
    """Return SQL that buckets a word position: exact below 8, then on a log scale with four buckets per doubling."""
    return f"IF({position} < 8, {position}, int(4 * log2({position})))"


# N-grams checked for support at each word ``w0``, preceded by ``w1``, ``w2`` and ``w3``. The bigram determines whether
# the transition is allowed. States are listed from least to most specific, each with the context that leads to it.
_BIGRAM_HASH_SQL = "xxhash64('pair', w0, w1)"
_STATE_COLUMNS = ("w0", "w0, stage", "w0, stage, w1, w2", "w0, stage, w1, w2, w3")
_CONTEXT_COLUMNS = ("w1", "w1, stage", "w1, stage, w2", "w1, stage, w2, w3")


def _backoff_key_sql(kind: str, levels: Sequence[str]) -> str:
    cases = " ".join(
        f"WHEN {level} THEN xxhash64('{kind}', {cols})"
        for level, cols in enumerate(levels, start=1)
    )
    return f"CASE level {cases} END"


def _extract_frequent_words(texts: DataFrame, min_support: int) -> DataFrame:
    """Return each occurrence of a frequent word with its ``state``, plus its ``context`` if its bigram is frequent."""
    word_hashes = ", ".join(
        f"xxhash64(get(words, n - {lag})) AS w{lag}" for lag in range(4)
    )
    word_struct = f"struct(n AS place, gaps[n] AS gap, word AS word, {_position_bucket_sql('n')} AS stage, {word_hashes})"
    words = texts.selectExpr(
        "digest",
        "rows",
        "holders",
        f"inline(transform(words, (word, n) -> {word_struct}))",
    )
    ngram_hashes = ", ".join(
        [_BIGRAM_HASH_SQL, *(f"xxhash64('state', {cols})" for cols in _STATE_COLUMNS)]
    )
    ngrams = words.selectExpr("*", f"posexplode(array({ngram_hashes})) AS (test, gram)")
    support = (
        ngrams.selectExpr("gram", "explode(holders)").distinct().groupBy("gram").count()
    )
    frequent_ngrams = broadcast_if_small(
        support.filter(f"count >= {min_support}").select("gram"), MAX_BROADCAST_GRAMS
    )
    return (
        ngrams.join(frequent_ngrams, "gram", "left_semi")
        .groupBy(*words.drop("holders").columns)
        .agg(F.expr("min(test) = 0 AS may_follow"), F.expr("max(test) AS level"))
        .selectExpr(
            *("digest", "rows", "place", "gap", "word", "w0"),
            f"{_backoff_key_sql('state', _STATE_COLUMNS)} AS state",
            f"IF(may_follow, {_backoff_key_sql('context', _CONTEXT_COLUMNS)}, NULL) AS context",
        )
    )


def _count_transitions(texts: DataFrame, min_support: int) -> DataFrame:
    """Count rows per transition, grouped by ``source`` state, ``target`` state and emitted ``piece``.

    The weight of a rare continuation is redistributed across the other continuations. If there are none, the text
    ends there: a target with no outgoing edges is a terminal state.
    """
    trailing_space = f"IF(size(words) > 0 OR size(holders) >= {min_support}, element_at(gaps, -1), '')"
    end_tokens = texts.selectExpr(
        "digest",
        "rows",
        "size(words) AS place",
        f"{trailing_space} AS gap",
        "'' AS word",
    )
    text_window = "OVER (PARTITION BY digest ORDER BY place)"
    steps = union_all(
        [_extract_frequent_words(texts, min_support), end_tokens]
    ).selectExpr(
        "*",
        f"lag(state) {text_window} AS before",
        f"lag(w0) {text_window} AS w1",
        f"lag(place, 1, -1) {text_window} + 1 AS due",
    )
    steps = steps.selectExpr(
        "*",
        f"{_position_bucket_sql('due')} AS stage",
        "IF(place = due, gap, '') || word AS piece",
    )
    source = f"coalesce(before, {START_STATE})"
    is_interior = "before IS NOT NULL AND state IS NOT NULL"
    context = f"coalesce(context, xxhash64('context', {_CONTEXT_COLUMNS[1]}))"
    end_state = "xxhash64('end', before)"
    hops = [
        {
            "source": source,
            "target": f"IF({is_interior}, {context}, coalesce(state, {end_state}))",
            "piece": f"IF({is_interior}, '', piece)",
        },
        {
            "source": f"IF({is_interior}, context, NULL)",
            "target": "state",
            "piece": "piece",
        },
    ]
    edges = steps.selectExpr("rows", explode_records(hops)).filter("source IS NOT NULL")
    return edges.groupBy("source", "target", "piece").agg(F.expr("sum(rows) AS rows"))


def fit_text(
    df: DataFrame,
    table: str,
    column: str,
    owner_columns: Sequence[str] = (),
    min_support: int = MIN_SUPPORT,
) -> TextModel:
    """Fit a Markov chain to all texts in ``column`` without truncation. Duplicate texts are processed once."""
    text_counts = (
        df.filter(f"{quoted(column)} IS NOT NULL")
        .groupBy(F.col(quoted(column)).alias("text"))
        .count()
    )
    texts = text_counts.selectExpr("text", "xxhash64(text) AS digest", "count AS rows")
    texts = spread(
        texts.join(
            _collect_text_owners(df, column, owner_columns, min_support), "digest"
        )
    ).selectExpr(
        "digest",
        "rows",
        "holders",
        f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
        f"split(text, {WORD_PATTERN}) AS gaps",
    )
    texts = materialize(texts)
    agg_exprs = ("sum(size(words))", "sum(rows)", "max(size(words))")
    num_words, *text_stats = texts.selectExpr(
        *(f"coalesce({expr}, 0)" for expr in agg_exprs)
    ).first()
    # Partition by digest before exploding to avoid shuffling individual words when regrouping them by text.
    partitioned = texts.repartition(
        estimate_num_partitions(df.sparkSession, num_words * len(_STATE_COLUMNS)),
        "digest",
    )
    transitions = materialize(_count_transitions(partitioned, min_support))
    intervals = materialize(
        running_totals(transitions, ["source", "target", "piece"], ["rows"])
    )
    states = intervals.groupBy(F.col("source").alias("target")).agg(
        F.expr("min(rows_before) AS _first"), F.expr("sum(rows) AS _total")
    )
    edges = lookup(intervals, states, "target").fillna(0, ["_first", "_total"])
    edges = edges.selectExpr(
        "rows_before AS _start", "rows AS _size", "piece AS _piece", "_first", "_total"
    )
    edge_stats_df = intervals.selectExpr("count(*)", "coalesce(sum(rows), 0)")
    row_count, edge_stats = run_concurrently(
        df.sparkSession, df.count, edge_stats_df.first
    )
    return TextModel(
        table,
        column,
        list(owner_columns),
        min_support,
        row_count,
        *text_stats,
        edges,
        *edge_stats,
    )


def extract_free_text(real: Reshaped, free_text: FreeTextColumns) -> Reshaped:
    """Fit a text model to each ``free_text`` column, using the table's primary key to identify row owners."""
    schema = real.schema
    columns = [
        (table, column) for table, names in free_text.items() for column in names
    ]
    for table, column in columns:
        text_cols = {
            field.name
            for field in schema.tables.get(table, ())
            if get_type_family(field.dataType) == "text"
        }
        if column not in text_cols or column in schema.id_columns(table):
            raise ValueError(
                f"Free text must be a text column and no key: {table}.{column}"
            )

    def fit_column(column_ref: tuple[str, str]) -> TextModel:
        return fit_text(
            real.tables[column_ref[0]], *column_ref, schema.primary_keys[column_ref[0]]
        )

    models = for_each(get_session(real.tables), columns, fit_column)
    return real.rewritten(
        models.values(),
        {table: real.tables[table].drop(*free_text[table]) for table, _ in columns},
    )
