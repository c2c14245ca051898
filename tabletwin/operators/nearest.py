"""Exact nearest-neighbor search from synthetic rows to real rows, without a cross join.

The space is partitioned into tiles of bounded size, and real points are cogrouped with query points by tile. Each
query searches its own tile first, then only the tiles within its best distance so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabletwin.functions import kdtree
from tabletwin.functions.sql import double_literal, quoted
from tabletwin.functions.values import as_number, as_text
from tabletwin.operators.skew import lookup
from tabletwin.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    union_all,
)

TILE_ROWS = 200_000
MAX_TILES = 1 << 16
SAMPLES_PER_TILE = 32
# Maximum jitter per axis, used to break ties on tile boundaries. Only affects tile assignment.
JITTER_SCALE = 1e-8

Bounds = tuple[np.ndarray, np.ndarray]


def find_nearest_records(
    real: DataFrame,
    synthetic: DataFrame,
    key: str,
    block_key: str,
    measures: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add the ``real_key`` and ``distance`` of the nearest real row to each synthetic row.

    Rows missing ``block_key`` or any of the ``measures`` are dropped. Candidates are the real rows with the same
    ``block_key`` value; if there are none, both columns are null. Distance is Euclidean, with each measure scaled by
    its standard deviation in the real data. Constant measures are ignored.
    """
    points = _select_coordinates(
        real, block_key, measures, f"{quoted(key)} AS real_key"
    )
    queries = _select_coordinates(synthetic, block_key, measures, "*")
    axes = _get_axis_columns(points.columns)
    block_sizes = (
        points.select("_block")
        .union(queries.select("_block"))
        .groupBy("_block")
        .count()
    )
    axis_stats, (total_rows, max_block_rows) = run_concurrently(
        real.sparkSession,
        points.selectExpr(
            *(f"array(min({x}), max({x}), avg({x}), stddev_pop({x}))" for x in axes)
        ).first,
        block_sizes.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first,
    )
    low, high, mean, stddev = np.nan_to_num(np.array(axis_stats, dtype=float)).T
    weight = 1 / np.where(low < high, stddev, np.inf)
    scaled_axes = {
        x: F.expr(f"({x} - {double_literal(m)}) * {double_literal(w)} + 0D")
        for x, m, w in zip(axes, mean, weight)
    }
    points = points.withColumns(scaled_axes)
    queries = queries.withColumns(scaled_axes)
    if max_block_rows <= tile_rows:
        return _search(points, queries, ["_block"]).drop("_block", *axes)

    point_cols = ["_block", *axes]
    matches = _search_in_tiles(
        points.groupBy(*point_cols).agg(F.expr("min(real_key) AS real_key")),
        queries.select(*point_cols).distinct(),
        tile_rows,
        max(tile_rows, math.ceil(total_rows / MAX_TILES)),
        ((low - mean) * weight - JITTER_SCALE, (high - mean) * weight + JITTER_SCALE),
    )
    matches = materialize(
        matches.select(F.struct(*point_cols).alias("_place"), "real_key", "distance")
    )
    return lookup(
        queries.withColumn("_place", F.struct(*point_cols)).drop(*point_cols),
        matches,
        "_place",
    ).drop("_place")


def _select_coordinates(
    df: DataFrame, block_key: str, measures: Sequence[str], passthrough: str
) -> DataFrame:
    axis_exprs = {
        f"_axis_{i}": as_number(df.schema[measure])
        for i, measure in enumerate(measures)
    }
    exprs = {"_block": as_text(df.schema[block_key]), **axis_exprs}
    return df.selectExpr(
        passthrough, *(f"{sql} AS {name}" for name, sql in exprs.items())
    ).dropna(subset=list(exprs))


def _get_axis_columns(columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column.startswith("_axis_")]


def _coordinates(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [rows[axis].to_numpy() for axis in _get_axis_columns(rows.schema.names)]
    )


def _jittered_coordinates(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _coordinates(rows) + rows["nudge"].to_numpy()[:, None]


def _search_in_tiles(
    points: DataFrame,
    queries: DataFrame,
    task_rows: int,
    tile_rows: int,
    bounds: Bounds,
) -> DataFrame:
    """Find the nearest point to each query. Both inputs must be distinct; a task holds about ``task_rows`` of each."""
    spark = points.sparkSession
    point_cols = queries.columns
    jitter = F.expr(
        f"{JITTER_SCALE}D * xxhash64({', '.join(_get_axis_columns(point_cols))}) / {2**63}D"
    )
    points = materialize(points.withColumn("nudge", jitter))
    tilings = spark.sparkContext.broadcast(_build_tilings(points, tile_rows, bounds))
    points, queries = run_concurrently(
        spark,
        lambda: materialize(_with_tiles(points, tilings)),
        lambda: materialize(_with_tiles(queries.withColumn("nudge", jitter), tilings)),
    )
    local_matches = materialize(
        _select_nearest(_search_balanced(points, queries, task_rows), point_cols)
    )
    radius_queries = local_matches.filter("distance > 0").selectExpr(
        *point_cols, "0D AS nudge", "distance AS reach", "tile AS home"
    )
    cross_tile_queries = (
        _with_tiles(radius_queries, tilings)
        .filter("tile != home")
        .select(*point_cols, "tile")
    )
    return _select_nearest(
        local_matches.unionByName(
            _search_balanced(points, materialize(cross_tile_queries), task_rows)
        ),
        point_cols,
    )


def _select_nearest(candidates: DataFrame, point_cols: Sequence[str]) -> DataFrame:
    best_match = F.expr("min(struct(distance, real_key, tile)) AS best")
    return candidates.groupBy(*point_cols).agg(best_match).select(*point_cols, "best.*")


def _build_tilings(
    points: DataFrame, tile_rows: int, bounds: Bounds
) -> dict[str, kdtree.KdTree]:
    """Build a k-d tree tiling for each block too large for one tile, using a fixed-size sample per tile."""
    samples_per_tile, (low, high) = min(SAMPLES_PER_TILE, tile_rows), bounds
    sample = (
        points.filter(
            f"pmod(xxhash64(_block, nudge), {tile_rows}) < {samples_per_tile}"
        )
        .drop("real_key")
        .toArrow()
    )
    coords = _jittered_coordinates(sample)
    return {
        block: kdtree.build_kdtree(coords[indices], samples_per_tile)[0]._replace(
            low=low, high=high
        )
        for block, indices in _rows_by_block(sample)
        if len(indices) > samples_per_tile
    }


def _rows_by_block(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    indexed = pa.table({"block": rows["_block"], "row": np.arange(len(rows))})
    grouped = indexed.group_by("block", use_threads=False).aggregate([("row", "list")])
    return (
        (block.as_py(), indices.values.to_numpy())
        for block, indices in zip(grouped["block"], grouped["row_list"])
    )


def _with_tiles(df: DataFrame, tilings: Broadcast) -> DataFrame:
    """Assign each row to a ``tile`` and drop the jitter column ``nudge``.

    If ``df`` has a ``reach`` column, emit one row for every tile within that search radius.
    """

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = _jittered_coordinates(batch)
            index_chunks = []
            tile_chunks = []
            for block, indices in _rows_by_block(batch):
                tree = tilings.value.get(block)
                tile_ids = np.zeros(len(indices), np.int64)
                if tree and "reach" in batch.schema.names:
                    radii = (
                        batch["reach"].to_numpy()[indices]
                        + JITTER_SCALE * coords.shape[1]
                    )
                    query_indices, tile_ids = tree.leaves_within(coords[indices], radii)
                    indices = indices[query_indices]
                elif tree:
                    tile_ids = tree.leaf_of(coords[indices])
                index_chunks.append(indices)
                tile_chunks.append(tile_ids)
            yield batch.take(np.concatenate(index_chunks)).append_column(
                "tile", pa.array(np.concatenate(tile_chunks))
            )

    return df.mapInArrow(
        assign_tiles, StructType([*df.schema]).add("tile", "long")
    ).drop("nudge")


def _search_balanced(
    points: DataFrame, queries: DataFrame, task_rows: int
) -> DataFrame:
    """Search within each tile, salting skewed tiles.

    A tile's points and queries are hashed into partitions of about ``task_rows``, and every query partition is
    searched against every point partition.
    """
    tile_keys = ["_block", "tile"]
    sides = {"points": points, "probes": queries}
    combined = union_all(
        df.selectExpr(*tile_keys, f"'{side}' AS side") for side, df in sides.items()
    )
    num_parts = [
        F.expr(f"greatest(1, ceil(count_if(side = '{side}') / {task_rows})) AS {side}")
        for side in sides
    ]
    skewed_tiles = broadcast_if_small(
        combined.groupBy(*tile_keys).agg(*num_parts).filter("points * probes > 1"),
        4 * MAX_TILES,
    )

    def add_salt(side: str, other_side: str) -> DataFrame:
        return (
            sides[side]
            .join(skewed_tiles, tile_keys, "left")
            .selectExpr(
                "* EXCEPT (points, probes)",
                f"pmod(xxhash64({', '.join(_get_axis_columns(queries.columns))}), coalesce({side}, 1)) AS {side}_part",
                f"explode(sequence(0L, coalesce({other_side}, 1) - 1)) AS {other_side}_part",
            )
        )

    matches = _search(
        add_salt("points", "probes"),
        add_salt("probes", "points"),
        [*tile_keys, "points_part", "probes_part"],
    )
    return matches.filter("distance IS NOT NULL").drop("points_part", "probes_part")


def _search(points: DataFrame, queries: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add the ``real_key`` and ``distance`` of the nearest point in the same group to each query."""

    def search_group(point_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        keys = pa.nulls(len(query_rows), point_rows["real_key"].type)
        distances = pa.nulls(len(query_rows), pa.float64())
        if len(point_rows) and len(query_rows):
            nearest, distance = kdtree.find_nearest_neighbors(
                _coordinates(point_rows), _coordinates(query_rows)
            )
            keys = point_rows["real_key"].take(nearest)
            distances = pa.array(distance)
        return query_rows.append_column("real_key", keys).append_column(
            "distance", distances
        )

    schema = (
        StructType([*queries.schema])
        .add("real_key", points.schema["real_key"].dataType)
        .add("distance", "double")
    )
    return (
        points.groupBy(*group_keys)
        .cogroup(queries.groupBy(*group_keys))
        .applyInArrow(search_group, schema)
    )
