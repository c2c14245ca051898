"""Merge per-tile links into groups of similar rows without materializing all matching pairs.

Exact duplicates form one equivalence class and are compared once. A tile emits each linked class as a ``node``, with
the ``root`` of its local connected component and its local number of ``links``, so output size is linear in the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.operators.components import connected_components, min_component_labels
from tabletwin.runtime import broadcast_if_small, materialize

TILE_LINKS_SCHEMA = "node bigint, root bigint, links bigint"
MAX_BROADCAST_CLASSES = 200_000


def condense_tile_links(
    nodes: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the links between indices ``a`` and ``b``, each listed once, into ``TILE_LINKS_SCHEMA`` rows."""
    link_counts = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    linked = np.flatnonzero(link_counts)
    roots = min_component_labels(a, b, len(nodes))
    return pa.record_batch(
        {
            "node": nodes[linked],
            "root": nodes[roots[linked]],
            "links": link_counts[linked],
        }
    )


def find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter("node != root").selectExpr("node AS a", "root AS b")
    )


def with_groups(df: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``leader``, the smallest member of the row's group (null for singletons).

    ``classes`` has one row per ``fingerprint`` in ``df``, with its ``node``, its number of ``copies`` and its
    smallest member as ``first``. Aggregates are materialized before they are joined, so that they are either
    broadcast or have their skewed keys split by adaptive query execution.
    """
    links = materialize(links)
    node_stats = (
        links.unionByName(find_components(links), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.max("component").alias("component"))
    )
    linked_classes = materialize(
        classes.join(node_stats, "node", "left")
        .selectExpr(
            "fingerprint",
            "first",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    leaders = broadcast_if_small(
        linked_classes.groupBy("component").agg(F.min("first").alias("leader")),
        MAX_BROADCAST_CLASSES,
    )
    group_lookup = linked_classes.join(leaders, "component").select(
        "fingerprint", "n_links", "leader"
    )
    return df.join(
        broadcast_if_small(group_lookup, MAX_BROADCAST_CLASSES), "fingerprint", "left"
    ).fillna({"n_links": 0})
