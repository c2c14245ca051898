"""Exact top-k search by inner product, with columnar branch and bound.

Candidates are stored by dimension, and scores are accumulated one block of dimensions at a time. The contribution
of the remaining dimensions is at most the product of the two remaining norms, so pairs that can no longer reach a
query's k-th best score are pruned and the rest are compacted (de Vries et al., "Efficient k-NN Search on
Vertically Decomposed Data", 2002).

If the candidates exceed one shard, they are partitioned into cells by nearest pivot. A query first searches a shard
of its nearest cell and uses the k-th best score there as a threshold: cells that can't reach it are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tabletwin.functions.sql import long_array
from tabletwin.llm import arrays
from tabletwin.llm.columns import is_finite_vector
from tabletwin.runtime import broadcast_if_small, materialize

TILE_COMPONENTS = 1 << 21
MIN_TILE_QUERIES = 256
QUERY_BLOCK = 64
CANDIDATE_BLOCK = 2048
DIMENSION_BLOCKS = 8
COMPACTION_THRESHOLD = 0.03
EXACT_DOUBLE_LIMIT = 2.0**52
SCORE_RANGE = np.iinfo(np.int64)
NO_SCORE_FLOOR = "double('-inf') AS floor"
BOUND_MARGIN = 1e-9
ROUNDING_SLACK = 1e-6
MAX_BROADCAST_SHARDS = 1_000_000


class _ColumnarVectors:
    """Vectors in columnar layout: ``blocks`` of dimensions, and each vector's ``remaining`` norm after each block."""

    def __init__(self, vectors: np.ndarray, dim_blocks: list[np.ndarray]) -> None:
        self.blocks = [
            np.ascontiguousarray(vectors[:, block].T) for block in dim_blocks
        ]
        cumulative_squares = np.cumsum(
            [np.square(block).sum(axis=0) for block in self.blocks], axis=0
        )
        # Round the norms up so that pairs tied with the k-th best score are not pruned.
        self.remaining = np.sqrt(cumulative_squares[-1] - cumulative_squares) * (
            1 + 1e-12
        )


def _pairs_above_threshold(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices and scores of the pairs that score at least their query's threshold."""
    scores, last_step = 0, len(queries.blocks) - 1
    for step in range(last_step + 1):
        scores += queries.blocks[step].T @ candidates.blocks[step]
        active = (
            scores + np.outer(queries.remaining[step], candidates.remaining[step])
            >= thresholds[:, None]
        )
        if np.count_nonzero(active) < COMPACTION_THRESHOLD * active.size:
            break
    query, candidate = np.nonzero(active)
    scores = scores[query, candidate]
    for block in range(step + 1, last_step + 1):
        scores += np.einsum(
            "ij,ij->j",
            queries.blocks[block][:, query],
            candidates.blocks[block][:, candidate],
        )
        active = (
            scores
            + queries.remaining[block][query] * candidates.remaining[block][candidate]
            >= thresholds[query]
        )
        query = query[active]
        candidate = candidate[active]
        scores = scores[active]
    return query, candidate, scores.astype(np.int64)


def _oversized_pairs_above_threshold(
    queries: np.ndarray,
    candidates: np.ndarray,
    dim_blocks: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Like :func:`_pairs_above_threshold`, for vectors whose products can't be represented exactly as doubles.

    Pruning runs on vectors scaled so that no component exceeds 1, with thresholds lowered by more than the maximum
    rounding error. Only the remaining candidates are rescored with exact integer arithmetic.
    """
    query_scales = np.abs(queries).max(axis=1, initial=1)
    candidate_scale = np.abs(candidates).max(initial=1)
    relaxed_thresholds = np.where(
        thresholds > SCORE_RANGE.min,
        thresholds / query_scales / candidate_scale - ROUNDING_SLACK * queries.shape[1],
        -np.inf,
    )
    scaled = _ColumnarVectors(
        queries / query_scales[:, None], dim_blocks
    ), _ColumnarVectors(candidates / candidate_scale, dim_blocks)
    query, candidate, _ = _pairs_above_threshold(*scaled, relaxed_thresholds)
    unique_candidates, inverse = np.unique(candidate, return_inverse=True)
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = (to_python_int(queries) @ to_python_int(candidates[unique_candidates]).T)[
        query, inverse
    ]
    return (
        query,
        candidate,
        np.clip(scores, SCORE_RANGE.min, SCORE_RANGE.max).astype(np.int64),
    )


def _split_into_blocks(
    table: pa.Table,
    vectors: np.ndarray,
    dim_blocks: list[np.ndarray],
    first_size: int,
    block_size: int,
) -> list[tuple]:
    """Split vectors into a block of ``first_size`` rows followed by blocks of ``block_size`` rows.

    Each block is a tuple of ids, row indices and columnar vectors. Oversized vectors go in separate blocks, with
    ``None`` in place of the columnar vectors.
    """
    ids = table["vec_id"].to_numpy()
    fits_double = np.square(vectors).sum(axis=1) < EXACT_DOUBLE_LIMIT
    blocks = []
    for indices in (np.flatnonzero(fits_double), np.flatnonzero(~fits_double)):
        for rows in filter(
            len, np.split(indices, range(first_size, len(indices), block_size))
        ):
            blocks.append(
                (
                    ids[rows],
                    rows,
                    (
                        _ColumnarVectors(vectors[rows], dim_blocks)
                        if fits_double[rows[0]]
                        else None
                    ),
                )
            )
    return blocks


def _quantize(
    embeddings: pa.Array | pa.ChunkedArray, width: int, scale: float
) -> np.ndarray:
    return np.nan_to_num(np.floor(scale * arrays.padded_matrix(embeddings, width)))


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, scale: float
) -> pa.Table:
    """Return each query's top ``k`` candidates in the tile, using its ``floor`` as the minimum score."""
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
            for table in (query_table, candidate_table)
        ),
    )
    queries, candidates = (
        _quantize(table["embedding"], width, scale)
        for table in (query_table, candidate_table)
    )
    dims_by_magnitude = np.argsort(-np.square(candidates).sum(axis=0))
    dim_blocks = np.array_split(dims_by_magnitude, min(width, DIMENSION_BLOCKS))
    candidate_blocks = _split_into_blocks(
        candidate_table, candidates, dim_blocks, 8 * k, CANDIDATE_BLOCK
    )
    results = [np.empty((3, 0), np.int64)]
    for query_ids, query_rows, query_columns in _split_into_blocks(
        query_table, queries, dim_blocks, QUERY_BLOCK, QUERY_BLOCK
    ):
        best = results[0]
        thresholds = query_table["floor"].to_numpy()[query_rows]
        for ids, rows, columns in candidate_blocks:
            if query_columns and columns:
                query, candidate, scores = _pairs_above_threshold(
                    query_columns, columns, thresholds
                )
            else:
                matrices = queries[query_rows], candidates[rows]
                query, candidate, scores = _oversized_pairs_above_threshold(
                    *matrices, dim_blocks, thresholds
                )
            not_self_match = query_ids[query] != ids[candidate]
            best = np.hstack(
                [best, np.stack([query, ids[candidate], scores])[:, not_self_match]]
            )
            best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
            ranks = arrays.ranges(1, np.bincount(best[0]))
            thresholds[best[0, ranks == k]] = best[2, ranks == k]
            best = best[:, ranks <= k]
        results.append(np.stack([query_ids[best[0]], best[1], best[2]]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
    )
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


class _PivotIndex(NamedTuple):
    """An index that partitions vectors, quantized by ``scale``, into cells around ``pivots``."""

    pivots: np.ndarray
    scale: float

    def blocks(self, embeddings: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        for rows in (
            slice(start, start + MIN_TILE_QUERIES)
            for start in range(0, len(embeddings), MIN_TILE_QUERIES)
        ):
            yield rows, _quantize(embeddings[rows], self.pivots.shape[1], self.scale)

    def place(self, embedding_col: str) -> Column:
        """Return a struct of each vector's nearest ``cell``, its ``distance`` to that pivot and its ``norm``."""

        def assign_cells(vectors: np.ndarray) -> list[np.ndarray]:
            cells = np.argmax(
                vectors @ self.pivots.T - np.square(self.pivots).sum(axis=1) / 2, axis=1
            )
            return [
                cells,
                np.linalg.norm(vectors - self.pivots[cells], axis=1),
                np.linalg.norm(vectors, axis=1),
            ]

        @F.arrow_udf("cell bigint, distance double, norm double")
        def assign_cells_udf(embeddings: pa.Array) -> pa.Array:
            with np.errstate(all="ignore"):
                columns = zip(
                    *[assign_cells(vectors) for _, vectors in self.blocks(embeddings)]
                )
            return pa.StructArray.from_arrays(
                list(map(np.concatenate, columns)), ["cell", "distance", "norm"]
            )

        return assign_cells_udf(embedding_col)

    def cells_in_reach(
        self,
        embedding_col: str,
        threshold_col: str,
        radii: np.ndarray,
        max_norms: np.ndarray,
    ) -> Column:
        """Return the cells whose score upper bound, based on ``radii`` and ``max_norms``, reaches the threshold."""

        def may_reach_threshold(
            queries: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
            bounds = np.minimum(
                queries @ self.pivots.T + query_norms * radii, query_norms * max_norms
            )
            bounds = np.maximum(
                bounds + BOUND_MARGIN * query_norms * (max_norms + radii),
                SCORE_RANGE.min,
            )
            return ~(bounds < thresholds[:, None])

        @F.arrow_udf("array<bigint>")
        def select_cells_udf(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
            with np.errstate(all="ignore"):
                masks = (
                    may_reach_threshold(queries, thresholds[rows].to_numpy())
                    for rows, queries in self.blocks(embeddings)
                )
                return pa.array(
                    [np.flatnonzero(row) for mask in masks for row in mask],
                    pa.list_(pa.int64()),
                )

        return select_cells_udf(embedding_col, threshold_col)


class _TopKSearch(NamedTuple):
    """Settings for one search. Each task processes about ``block_rows`` queries and ``block_rows`` candidates."""

    k: int
    scale: float
    width: int
    block_rows: int

    def ranked(self, matches: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= self.k
        )

    def in_tiles(
        self, queries: DataFrame, candidates: DataFrame, num_tiles: int
    ) -> DataFrame:
        """Search each ``shard`` by hashing its queries into ``groups`` tiles and replicating its candidates to each."""

        def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            with np.errstate(over="ignore"):
                return _search_tile(query_table, candidate_table, k, scale)

        def group_by_tile(vectors: DataFrame, *columns: str) -> GroupedData:
            # Both sides may come from the same DataFrame, so re-alias the columns to avoid ambiguous references.
            tiled = vectors.selectExpr(
                *columns,
                *(f"{name} AS {name}" for name in ("shard", "vec_id", "embedding")),
            )
            return tiled.repartition(
                min(4 * num_tiles, 1 << 20), "shard", "tile"
            ).groupBy("shard", "tile")

        k, scale = self.k, self.scale
        query_tiles = group_by_tile(
            queries, "pmod(xxhash64(vec_id), groups) AS tile", "floor"
        )
        candidate_tiles = group_by_tile(
            candidates, "explode(sequence(0L, groups - 1)) AS tile"
        )
        return query_tiles.cogroup(candidate_tiles).applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )

    def visited(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Run :meth:`in_tiles` with enough tiles per shard to hold its ``probes``, skipping shards that have none."""
        probes = materialize(probes)
        tile_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / self.block_rows).alias("groups")
        )
        tile_counts = broadcast_if_small(tile_counts, MAX_BROADCAST_SHARDS)
        num_tiles = tile_counts.agg(F.sum("groups")).first()[0] or 1
        return self.in_tiles(
            probes.join(tile_counts, "shard"),
            candidates.join(tile_counts, "shard"),
            num_tiles,
        )

    def in_cells(
        self, queries: DataFrame, candidates: DataFrame, num_shards: int
    ) -> DataFrame:
        """Run the two-pass search, using at most ``block_rows`` candidates sampled by hash as pivots."""
        pivots = (
            candidates.orderBy(F.xxhash64("vec_id"))
            .limit(min(num_shards, self.block_rows))
            .toArrow()
        )
        index = _PivotIndex(
            _quantize(pivots["embedding"], self.width, self.scale), self.scale
        )
        queries, candidates = (
            materialize(
                df.withColumn("place", index.place("embedding")).select(
                    *df.columns, "place.*"
                )
            )
            for df in (queries, candidates)
        )
        cell_stats = np.array(
            candidates.groupBy("cell")
            .agg(F.count("*"), F.max("distance"), F.max("norm"))
            .collect()
        )
        sizes, radii, max_norms = (
            np.bincount(cell_stats[:, 0].astype(int), x, len(pivots))
            for x in cell_stats.T[1:]
        )
        shard_offsets = long_array(
            arrays.offsets_of(np.ceil(sizes / self.block_rows).astype(int))
        )
        start = f"{shard_offsets}[int(cell)]"
        end = f"{shard_offsets}[int(cell) + 1]"
        shard_id = F.expr(
            f"{start} + pmod(xxhash64(vec_id, 1), greatest(1, {end} - {start}))"
        )
        queries, candidates = queries.withColumn(
            "home", shard_id
        ), candidates.withColumn("shard", shard_id)

        first_pass = materialize(
            self.visited(
                queries.selectExpr("*", "home AS shard", NO_SCORE_FLOOR), candidates
            )
        )
        kth_best = self.ranked(first_pass).filter(f"rank = {self.k}")
        thresholds = kth_best.selectExpr("query_id AS vec_id", "double(score) AS floor")
        with_thresholds = (
            queries.drop("cell")
            .join(thresholds, "vec_id", "left")
            .fillna({"floor": -math.inf})
        )
        cells = with_thresholds.withColumn(
            "cell",
            F.explode(index.cells_in_reach("embedding", "floor", radii, max_norms)),
        )
        probes = cells.filter(f"{start} < {end}").withColumn(
            "shard", F.expr(f"explode(sequence({start}, {end} - 1))")
        )
        return first_pass.union(
            self.visited(probes.filter("shard != home"), candidates)
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    scale: float = 64,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Components are quantized to ``floor(scale * x)``, and the score is the integer inner product. Ties are broken by
    the smaller id, and a query never matches its own id. Both inputs are split into blocks of about
    ``tile_components`` values. Each task compares one query block with one candidate block and emits up to ``k``
    rows per query.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Scores are clamped to the int64 range. Duplicate candidates can be returned more than once, and
    queries with the same id share one result list. With fewer than ``k`` candidates, all are returned; with none,
    the result is empty. Other columns are ignored.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    inputs = queries.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False))
    )
    num_queries, num_candidates, width = inputs.selectExpr(
        "count_if(asks)", "count_if(NOT asks)", "max(size(embedding))"
    ).first()
    search = _TopKSearch(k, scale, width or 1, max(1, tile_components // (width or 1)))
    if num_candidates > search.block_rows:
        return search.ranked(
            search.in_cells(
                queries, candidates, math.ceil(num_candidates / search.block_rows)
            )
        )
    target_parallelism = min(
        queries.sparkSession.sparkContext.defaultParallelism,
        num_queries // MIN_TILE_QUERIES,
    )
    num_tiles = max(1, math.ceil(num_queries / search.block_rows), target_parallelism)
    single_shard_exprs = "*", "0L AS shard", f"{num_tiles}L AS groups"
    inputs = queries.selectExpr(
        *single_shard_exprs, NO_SCORE_FLOOR
    ), candidates.selectExpr(*single_shard_exprs)
    return search.ranked(search.in_tiles(*inputs, num_tiles))
