"""Find connected components using iterative edge contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.operators.skew import lookup
from tabletwin.runtime import materialize, union_all
from tabletwin.schema import Link, Tables

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label every ``node`` in the edge list ``(a, b)`` with its ``component``, identified by a representative node.

    Each iteration finds local components within bounded chunks of edges. Components that share a node form the next
    iteration's edges, until one chunk remains. Roots are chosen by random priority, so the node count shrinks by a
    constant factor per iteration even on a long chain. A node produces only one row per chunk, regardless of degree.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    levels: list[DataFrame] = []

    def contract(chunks: DataFrame) -> DataFrame:
        ranked = chunks.selectExpr(
            "a",
            "b",
            *(f"xxhash64({len(levels)}, {end}) AS {end}_priority" for end in "ab"),
        )
        return ranked.mapInArrow(
            partial(_contract_edges, chunk_edges=chunk_edges),
            f"node {node_type}, root {node_type}",
        )

    edges = materialize(edges.select("a", "b"))
    while edges.count() > chunk_edges:
        endpoints = [
            f"named_struct('priority', xxhash64({len(levels)}, {end}), 'node', {end})"
            for end in "ab"
        ]
        roots = contract(
            edges.selectExpr(
                f"greatest({', '.join(endpoints)}) AS a",
                f"least({', '.join(endpoints)}) AS b",
            )
            .selectExpr("a.node AS a", "b.node AS b")
            .distinct()
            .repartitionByRange("a", "b")
            .sortWithinPartitions("a", "b")
        )
        merged = materialize(
            roots.withColumn(
                "label", F.expr("min(root) OVER (PARTITION BY node)")
            ).distinct()
        )
        levels.append(
            merged.filter("root = label").selectExpr("node", "label AS component")
        )
        edges = merged.filter("root != label").selectExpr("root AS a", "label AS b")
    labels = materialize(
        contract(edges.coalesce(1)).withColumnRenamed("root", "component")
    )
    while levels:
        label_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = lookup(levels.pop(), label_mapping, "component")
        labels = materialize(
            joined.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels


def _contract_edges(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Split the edges into chunks and yield each node with the root of its component within that chunk."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_edges):
            pending.append(batch.slice(offset, chunk_edges))
            if sum(batch_slice.num_rows for batch_slice in pending) >= chunk_edges:
                yield _find_chunk_roots(pa.concat_batches(pending))
                pending = []
    if pending:
        yield _find_chunk_roots(pa.concat_batches(pending))


def _find_chunk_roots(chunk: pa.RecordBatch) -> pa.RecordBatch:
    encoded = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    priority = np.empty(len(encoded.dictionary), np.int64)
    priority[endpoints] = pa.concat_arrays(
        [chunk["a_priority"], chunk["b_priority"]]
    ).to_numpy()
    priority_order = np.argsort(priority)
    a, b = np.argsort(priority_order)[endpoints].reshape(2, -1)
    nodes = encoded.dictionary.take(priority_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(min_component_labels(a, b, len(nodes)))}
    )


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component, given the edges ``(a, b)``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def find_linked_groups(
    tables: Tables, owner_link: Link, tie_link: Link, tie_column: str
) -> DataFrame:
    """Group the rows of a parent table that are transitively connected through their grandchildren.

    ``owner_link`` is the foreign key from the child table to the parent, and ``tie_link`` from the grandchild table
    to the child. Parent rows are connected when their grandchildren share a ``tie_column`` value. Splitting a
    dataset by group keeps connected rows together. Returns every distinct parent key with
    ``group_id`` (the smallest key in its group) and ``group_size``.
    """
    key = quoted(owner_link.parent_key)
    owners = tables[owner_link.parent_table].selectExpr(
        f"{key} AS key", _node_id_sql(owner_link.parent_key, "owner")
    )
    owners = owners.dropna().distinct()
    members = tables[owner_link.child_table].selectExpr(
        _node_id_sql(tie_link.parent_key, "member"),
        _node_id_sql(owner_link.child_key, "owner"),
    )
    members = materialize(
        lookup(members.dropna(), owners.select("owner"), "owner", "left_semi")
    )
    ties = tables[tie_link.child_table].selectExpr(
        _node_id_sql(tie_link.child_key, "member"), _node_id_sql(tie_column, "tie")
    )
    components = connected_components(
        _owner_to_tie_edges(members, ties.dropna())
    ).withColumnRenamed("node", "owner")
    labelled = owners.join(components, "owner", "left").selectExpr(
        "key", "coalesce(component, owner) AS component"
    )
    labelled = materialize(labelled)
    groups = labelled.groupBy("component").agg(
        F.min("key").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(labelled, groups, "component").selectExpr(
        f"key AS {key}", "group_id", "group_size"
    )


def _node_id_sql(column: str, kind: str) -> str:
    """Build a SQL expression for a node ID, prefixed by kind so that equal keys of different kinds don't collide."""
    return f"'{kind[0]}' || CAST({quoted(column)} AS STRING) AS {kind}"


def _owner_to_tie_edges(members: DataFrame, ties: DataFrame) -> DataFrame:
    """Connect each member's owners to its minimum ``tie`` and its ties to its minimum ``owner``, avoiding a cross join."""
    representatives = materialize(
        union_all([members, ties])
        .groupBy("member")
        .agg(
            F.expr("min(owner) AS first_owner"),
            F.expr("min(tie) AS first_tie"),
            F.expr("count(*) AS rows"),
        )
        .dropna()
    )
    extra_links = lookup(
        union_all([members, ties]),
        representatives.filter("rows > 2"),
        "member",
        "inner",
    )
    return representatives.selectExpr("first_owner AS a", "first_tie AS b").unionByName(
        extra_links.selectExpr(
            "coalesce(owner, first_owner) AS a", "coalesce(tie, first_tie) AS b"
        )
    )
