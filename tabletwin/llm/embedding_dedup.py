"""Cluster near-duplicate embeddings using binary quantization with correction factors.

Each unit vector is randomly rotated and stored as the signs of its coordinates, together with its inner product with
that code. Dividing by this factor gives an unbiased estimate of any other inner product, with a known error bound
(Gao and Long, "RaBitQ", 2024). Only pairs whose upper bound reaches the threshold are verified exactly.

Candidate generation shuffles only the codes and, on the query side, an int8 sketch to each tile (a pair of blocks).
Full vectors are joined back only for rows that belong to a candidate pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.llm import arrays
from tabletwin.llm.columns import is_finite_vector
from tabletwin.llm.groups import (
    MAX_BROADCAST_CLASSES,
    TILE_LINKS_SCHEMA,
    condense_tile_links,
    with_groups,
)
from tabletwin.runtime import broadcast_if_small, materialize_by_column

VECTORS_PER_BLOCK = 4096
VECTORS_PER_CHUNK = 256
ROUNDING_MARGIN = 1e-4
SKETCH_LEVELS = 127


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity search settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    A pair is verified if its estimate is within ``deviations`` standard errors of the threshold. Eight guarantees no
    false negatives in up to 65 dimensions, and a false negative probability of 10^-14 beyond that. ``routing_miss`` is
    the maximum probability that a linked pair in a large label never shares a locality-sensitive hashing (LSH)
    bucket; 0 disables LSH and uses one bucket per label.
    """

    threshold: float = 0.98
    deviations: float = 8.0
    routing_miss: float = 1e-9
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    def rotation(self, width: int) -> np.ndarray:
        """Return a uniformly random orthogonal matrix, seeded so that it is identical in every task."""
        q, r = np.linalg.qr(
            np.random.default_rng([self.seed, width]).standard_normal((width, width))
        )
        return q * np.sign(np.diag(r))

    def margins(self, factors: np.ndarray, width: int) -> np.ndarray:
        """Return, for each correction factor, how much a linked pair's similarity may be underestimated."""
        max_error = (
            math.sqrt(1 - self.threshold**2)
            * np.sqrt(np.maximum(1 - factors**2, 0))
            / factors
        )
        return (
            max_error * min(1, self.deviations / math.sqrt(max(1, width - 1)))
            + ROUNDING_MARGIN
        )

    def routes_needed(self, bits: Column) -> Column:
        """Return the number of ``bits``-bit LSH tables needed for a linked pair to collide at least once."""
        if not self.routing_miss:
            return F.lit(None).cast("long")
        collision_prob = F.pow(1 - math.acos(self.threshold) / math.pi, bits)
        return F.ceil(math.log(self.routing_miss) / F.log1p(-collision_prob))

    def buckets(self, vectors: np.ndarray, routes: int, bits: int) -> np.ndarray:
        """Hash each vector into ``routes`` LSH tables, using ``bits`` random hyperplanes per table."""
        width = vectors.shape[1]
        hyperplanes = np.random.default_rng([self.seed, width, bits]).standard_normal(
            (routes * bits, width)
        )
        return (vectors @ hyperplanes.T > 0).reshape(len(vectors), routes, bits) @ (
            1 << np.arange(bits)
        )


def scale_vectors(
    embeddings: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return double-precision vectors and their norms, each scaled by a power of two to avoid overflow when squared."""
    vectors = arrays.padded_matrix(embeddings, width)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode rotated unit vectors as packed sign bits and correction factors."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def decode(codes: np.ndarray, factors: np.ndarray, width: int) -> np.ndarray:
    """Decode codes into vectors whose dot product with a rotated unit vector is an unbiased cosine estimate."""
    signs = 2 * np.unpackbits(codes, axis=1, count=width).astype(np.float32) - 1
    return signs / (factors[:, None] * math.sqrt(width)).astype(np.float32)


def sketch(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize rotated unit vectors to int8. Return the sketches and their L2 errors after normalization."""
    quantized = np.rint(
        rotated / np.abs(rotated).max(axis=1, keepdims=True) * SKETCH_LEVELS
    )
    return quantized.astype(np.int8), np.linalg.norm(
        rotated - _normalize_vectors(quantized), axis=1
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantize_vectors(
    classes: DataFrame, closeness: SimilarityConfig, block_vectors: int
) -> DataFrame:
    """Compute each vector's ``code``, ``factor``, ``sketch``, quantization error (``blur``) and LSH ``buckets``.

    A label stays in one bucket unless it has more blocks than the LSH tables it would need. Beyond that point, LSH
    replicates each vector fewer times than comparing all pairs of blocks would.
    """
    num_blocks = F.col("count") / block_vectors
    lsh_params = (
        classes.groupBy("label", "width")
        .count()
        .withColumn("bits", F.greatest(F.ceil(F.log2(num_blocks)), F.lit(1)))
        .withColumn("routes", closeness.routes_needed(F.col("bits")))
        .filter(F.col("routes") < num_blocks)
    )
    vectors_df = classes.join(
        broadcast_if_small(lsh_params, MAX_BROADCAST_CLASSES),
        ["label", "width"],
        "left",
    )
    vectors_df = vectors_df.fillna({"bits": 0, "routes": 1})
    vectors_df = vectors_df.select(
        "node", "label", "embedding", "width", "bits", "routes"
    )

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(closeness.rotation)
        for batch in batches:
            row_params = np.stack(
                [batch[name].to_numpy() for name in ("width", "routes", "bits")], axis=1
            )
            for params in np.unique(row_params, axis=0):
                (width, num_tables, bits), rows = params.tolist(), batch.filter(
                    (row_params == params).all(axis=1)
                )
                vectors, norms = scale_vectors(rows["embedding"], width)
                rotated = vectors / norms[:, None] @ get_rotation(width)
                (codes, factors), (sketches, sketch_errors) = encode(rotated), sketch(
                    rotated
                )
                new_columns = {
                    "code": list(map(bytes, codes)),
                    "factor": factors,
                    "sketch": list(map(bytes, sketches)),
                    "blur": sketch_errors,
                    "buckets": list(closeness.buckets(vectors, num_tables, bits)),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in ("node", "label", "width")}
                    | new_columns
                )

    passthrough_ddl = vectors_df.select("node", "label", "width").schema.toDDL()
    schema = f"{passthrough_ddl}, code binary, factor double, sketch binary, blur double, buckets array<bigint>"
    return materialize_by_column(vectors_df.mapInArrow(quantize_batches, schema))


def _replicate_to_tiles(quantized: DataFrame, block_vectors: int) -> DataFrame:
    """Salt each bucket into blocks and replicate each code to every tile ``(low, high)`` that includes its block."""
    bucket_keys = ["label", "width", "route", "bucket"]
    bucketed = quantized.select("*", F.posexplode("buckets").alias("route", "bucket"))
    oversized_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        bucketed.join(
            broadcast_if_small(oversized_buckets, MAX_BROADCAST_CLASSES),
            bucket_keys,
            "left",
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr(
            f"struct({', '.join(bucket_keys)}, least(block, other) AS low, greatest(block, other) AS high) AS tile",
            "block <= other AS asks",
            "block >= other AS answers",
            "slice(buckets, 1, route) AS earlier_buckets",
            "IF(block <= other, sketch, NULL) AS sketch",
            *("node", "code", "factor", "blur"),
        )
    )


def _decode_binary_rows(
    column: pa.ChunkedArray, rows: np.ndarray, dtype: type
) -> np.ndarray:
    return np.frombuffer(b"".join(column.take(rows).to_pylist()), dtype).reshape(
        len(rows), -1
    )


def _iter_candidate_pairs(
    tile: pa.Table,
    closeness: SimilarityConfig,
    get_query_vectors: Callable[[np.ndarray], np.ndarray],
    blur: float = 0.0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Estimate cosine similarities between a tile's two blocks in chunks, and yield the candidate pairs.

    ``get_query_vectors`` returns the rotated unit vectors for the given query rows, with an error of at most ``blur``.
    """
    width = tile["tile"][0]["width"].as_py()
    table_index = len(tile["earlier_buckets"][0])
    is_query = tile["asks"].to_numpy()
    is_target = tile["answers"].to_numpy()
    query_rows = np.flatnonzero(is_query)
    target_rows = np.flatnonzero(is_target)
    if not (len(query_rows) and len(target_rows)):
        return
    factors = tile["factor"].to_numpy()[target_rows]
    decoded = decode(
        _decode_binary_rows(tile["code"], target_rows, np.uint8), factors, width
    )
    cutoffs = (
        closeness.threshold - closeness.margins(factors, width) - blur / factors
    ).astype(np.float32)
    earlier_buckets = (
        tile["earlier_buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), table_index)
        .T
    )
    for chunk in np.split(
        query_rows, range(VECTORS_PER_CHUNK, len(query_rows), VECTORS_PER_CHUNK)
    ):
        row, column = np.nonzero(
            get_query_vectors(chunk).astype(np.float32) @ decoded.T >= cutoffs
        )
        a, b = chunk[row], target_rows[column]
        # Deduplicate pairs: emit each only for the first LSH table it collides in, and within a block only as a < b.
        should_emit = ~is_target[a] | (a < b)
        for buckets in earlier_buckets:
            should_emit &= buckets[a] != buckets[b]
        yield a[should_emit], b[should_emit]


def _filter_candidate_rows(tile: pa.Table, closeness: SimilarityConfig) -> pa.Table:
    """Return the rows of a tile that belong to a candidate pair, based on their codes and sketches."""
    is_candidate = np.zeros(len(tile), bool)

    def decode_sketches(chunk: np.ndarray) -> np.ndarray:
        return _normalize_vectors(
            _decode_binary_rows(tile["sketch"], chunk, np.int8).astype(float)
        )

    for a, b in _iter_candidate_pairs(
        tile, closeness, decode_sketches, tile["blur"].to_numpy().max()
    ):
        is_candidate[a] = is_candidate[b] = True
    return tile.filter(is_candidate).drop_columns(["sketch", "blur"])


def _verify_candidate_pairs(tile: pa.Table, closeness: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs by recomputing their cosine similarity in double precision."""
    vectors, norms = scale_vectors(tile["embedding"], len(tile["embedding"][0]))
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    rotation = closeness.rotation(vectors.shape[1])

    def compute_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        (left, row), (right, column) = np.unique(a, return_inverse=True), np.unique(
            b, return_inverse=True
        )
        is_match = (vectors[left] @ vectors[right].T)[row, column] / (
            norms[a] * norms[b]
        ) >= closeness.threshold
        return condense_tile_links(nodes, copies, a[is_match], b[is_match])

    pairs = _iter_candidate_pairs(
        tile, closeness, lambda chunk: vectors[chunk] / norms[chunk, None] @ rotation
    )
    return pa.Table.from_batches(starmap(compute_links, pairs))


def cluster_embeddings(
    embeddings: DataFrame,
    closeness: SimilarityConfig = SimilarityConfig(),
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked if they have the same label and their double-precision cosine similarity reaches the threshold.
    ``component_id`` is the smallest id in the connected component, and rows with that id are marked ``kept``.
    Identical vectors are deduplicated before comparison, and a task holds two blocks of about ``block_vectors``
    vectors regardless of label or cluster size.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths are never linked. Rows with duplicate ids are counted separately. Null ids are
    ignored when choosing ``component_id``, so a cluster with only null ids gets a null ``component_id`` and is kept.
    Empty input produces empty output, and other columns are ignored.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    hash_columns = [
        F.xxhash64(F.lit(name), "label", vector).alias(name) for name in ("high", "low")
    ]
    rows = embeddings.select(
        "vec_id",
        "label",
        vector,
        F.when(is_valid, F.struct(*hash_columns)).alias("fingerprint"),
    )
    classes = materialize_by_column(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "label")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            F.first(vector).alias("embedding"),
        )
        .withColumns({"width": F.size(vector), "node": F.monotonically_increasing_id()})
    )

    def apply_per_tile(
        df: DataFrame,
        func: Callable[[pa.Table, SimilarityConfig], pa.Table],
        schema: str,
    ) -> DataFrame:
        tiles = df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile"
        )
        return tiles.groupBy("tile").applyInArrow(
            lambda tile: func(tile, closeness), schema
        )

    tile_rows = _replicate_to_tiles(
        _quantize_vectors(classes, closeness, block_vectors), block_vectors
    )
    candidates = materialize_by_column(
        apply_per_tile(
            tile_rows,
            _filter_candidate_rows,
            tile_rows.drop("sketch", "blur").schema.toDDL(),
        )
    )
    links = apply_per_tile(
        candidates.join(classes.select("node", "copies", "embedding"), "node"),
        _verify_candidate_pairs,
        TILE_LINKS_SCHEMA,
    )
    grouped = with_groups(rows.select("vec_id", "fingerprint"), classes, links)
    clustered = grouped.selectExpr(
        "vec_id", "n_links", "coalesce(leader, vec_id) AS component_id"
    )
    return clustered.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
