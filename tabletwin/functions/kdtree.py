"""A balanced k-d tree on NumPy arrays, for partitioning space into tiles and nearest-neighbor search within a tile."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 16
QUERY_BATCH_SIZE = 2_048
PAIR_BATCH_SIZE = 65_536


class KdTree(NamedTuple):
    """The split axis and split value of each node, by level. ``low`` and ``high`` define the bounding box."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    low: np.ndarray
    high: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        for axes, splits in self.levels:
            node = 2 * node + (points[rows, axes[node]] >= splits[node])
        return node

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for every leaf cell within a point's search radius."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        gaps = np.maximum(0, np.maximum(self.low - points, points - self.high))
        for axes, splits in self.levels:
            offset = points[rows, axes[node]] - splits[node]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(rows)), axes[node]] = np.abs(offset)
            crosses_split = np.linalg.norm(far_gaps, axis=1) <= radii[rows]
            node = np.concatenate(
                [2 * node + (offset >= 0), (2 * node + (offset < 0))[crosses_split]]
            )
            rows = np.concatenate([rows, rows[crosses_split]])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        return rows, node


def build_kdtree(points: np.ndarray, leaf_size: int) -> tuple[KdTree, np.ndarray]:
    """Build a tree by median splits on the highest-variance axis. Return it with each leaf's point indices."""
    depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
    indices = np.resize(
        np.arange(len(points)), (1, math.ceil(len(points) / 2**depth) * 2**depth)
    )
    levels = []
    for _ in range(depth):
        nodes = np.arange(len(indices))
        mid = indices.shape[1] // 2
        axes = points[indices].var(axis=1).argmax(axis=1)
        order = np.argpartition(points[indices, axes[:, None]], mid, axis=1)
        indices = np.take_along_axis(indices, order, axis=1)
        levels.append((axes, points[indices[nodes, mid], axes]))
        indices = indices.reshape(-1, mid)
    return KdTree(levels, points.min(axis=0), points.max(axis=0)), indices


def find_nearest_neighbors(
    points: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each query's nearest point. Points are deduplicated before the search."""
    points, original_indices = np.unique(points, axis=0, return_index=True)
    tree, members = build_kdtree(points, LEAF_SIZE)
    nearest = np.zeros(len(queries), np.int64)
    best_distances = np.full(len(queries), np.inf)

    def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        for start in range(0, len(rows), PAIR_BATCH_SIZE):
            batch = rows[start : start + PAIR_BATCH_SIZE]
            candidates = members[leaves[start : start + PAIR_BATCH_SIZE]]
            distances = np.linalg.norm(
                points[candidates] - queries[batch, None], axis=2
            )
            min_distances = distances.min(axis=1)
            np.minimum.at(best_distances, batch, min_distances)
            best_pairs = np.flatnonzero(min_distances == best_distances[batch])
            nearest[batch[best_pairs]] = candidates[
                best_pairs, distances[best_pairs].argmin(axis=1)
            ]

    search_leaves(np.arange(len(queries)), tree.leaf_of(queries))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        chunk = slice(start, start + QUERY_BATCH_SIZE)
        rows, leaves = tree.leaves_within(queries[chunk], best_distances[chunk])
        search_leaves(start + rows, leaves)
    return original_indices[nearest], best_distances
