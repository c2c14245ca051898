"""Compute node depths and subtree sizes in a self-referencing table using pointer jumping.

Each iteration replaces every node's pointer with its target's pointer, so a chain of n nodes takes log n iterations. A
node leaves the active set once it has no ancestor or descendant at the current jump distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import as_join_key
from tabletwin.operators.skew import lookup
from tabletwin.runtime import materialize_by_column, union_all


def compute_ancestry(df: DataFrame, key: str, parent_column: str) -> DataFrame:
    """Return the ``node``, ``parent``, ``depth`` and subtree ``size`` for each distinct non-null ``key``.

    A node is a root (null parent, depth 0) if its ``parent_column`` is null or unmatched, or if it is part of a cycle.
    Duplicate keys use their smallest parent. Integer keys are cast to bigint and all others to string.
    """
    key_field = df.schema[key]
    parent_field = df.schema[parent_column]
    edges = df.selectExpr(
        f"{as_join_key(key_field, parent_field)} AS node",
        f"{as_join_key(parent_field, key_field)} AS parent",
    )
    edges = (
        edges.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("nullif(min(parent), node) AS parent"))
    )
    edges = materialize_by_column(edges)
    flagged_edges = lookup(
        edges, edges.selectExpr("node AS parent", "true AS is_known"), "parent"
    )
    edges = materialize_by_column(
        flagged_edges.selectExpr("node", "IF(is_known, parent, NULL) AS parent")
    )
    resolved, unresolved = _traverse_by_pointer_jumping(edges)
    if unresolved is None:
        return edges.join(resolved, "node")
    cycle_nodes = unresolved.selectExpr("up AS node", "true AS on_cycle").distinct()
    subgraph = edges.join(unresolved, "node", "left_semi").join(
        cycle_nodes, "node", "left"
    )
    subgraph = materialize_by_column(
        subgraph.selectExpr("node", "IF(on_cycle, NULL, parent) AS parent")
    )
    return edges.join(resolved, "node").unionByName(
        subgraph.join(_traverse_by_pointer_jumping(subgraph)[0], "node")
    )


def _traverse_by_pointer_jumping(
    edges: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``depth`` and ``size`` for nodes that reach a root, and any unresolved nodes, whose ``up`` is in a cycle.

    Before iteration k, ``up`` is the ancestor 2^k steps away, if any, and ``depth`` and ``size`` count only closer nodes.
    Only cycles remain once an iteration neither resolves a node nor reduces the number of distinct targets. Both sides
    of each join are plain tables, so adaptive query execution can split the skewed partition of a hot target.
    """
    active = edges.selectExpr(
        "node", "parent AS up", "bigint(parent IS NOT NULL) AS depth", "1L AS size"
    )
    completed, previous_counts = [], None
    while True:
        unresolved = active.filter("up IS NOT NULL")
        counts = tuple(unresolved.selectExpr("count(*)", "count(DISTINCT up)").first())
        if not counts[0] or counts == previous_counts:
            resolved = union_all([*completed, active.filter("up IS NULL")]).select(
                "node", "depth", "size"
            )
            return resolved, unresolved if counts[0] else None
        targets = active.selectExpr("node AS up", "up AS further", "depth AS more")
        updates = [
            active.filter("up IS NULL").selectExpr("*", "false AS is_target"),
            unresolved.join(targets, "up").selectExpr(
                "node", "further AS up", "depth + more AS depth", "size"
            ),
            unresolved.selectExpr("up AS node", "size", "true AS is_target"),
        ]
        agg_exprs = (
            "max(up) AS up",
            "max(depth) AS depth",
            "sum(size) AS size",
            "count_if(is_target) > 0 AS is_target",
        )
        next_state = materialize_by_column(
            union_all(updates).groupBy("node").agg(*map(F.expr, agg_exprs))
        )
        completed.append(next_state.filter("up IS NULL AND NOT is_target"))
        active = next_state.filter("up IS NOT NULL OR is_target").drop("is_target")
        previous_counts = counts
