"""Build a trie of shared conversation prefixes and count the tokens that prefix caching would save.

Conversations are split into shards by id range. Each shard has an inverted index that maps every (position, turn)
pair to a bitset of the conversations containing it. The trie is built depth first: intersecting a node's bitset
with those of the next position gives its children. Nodes are keyed by a digest of their turns, so one aggregation
merges them across shards, and even a prefix shared by a third of all conversations produces only one row per shard.

Subtree sums need no iteration either. Each node is owned by the shard with its smallest conversation id, so every
shard sums its own nodes bottom-up and the partial sums are then combined. Only turn digests and sizes are shuffled,
never the text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.runtime import materialize_by_column, union_all

SHARD_CONVERSATIONS = 4_096
SHARD_TURNS = 200_000
DIGEST_BYTES = 16
ROOT_DIGEST = bytes(DIGEST_BYTES)

_SHARD_NODE_SCHEMA = (
    "shard bigint, place bigint, parent_place bigint, node binary, depth bigint, turn_digest binary, tokens bigint, "
    "first_member bigint, members bigint, ends array<bigint>"
)
_PARTIAL_SUM_SCHEMA = "node binary, parent binary, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


class PrefixTrie(NamedTuple):
    """The result of :func:`prefix_trie`.

    Attributes:
        nodes: One row per distinct prefix. ``node`` identifies the prefix, ``parent`` identifies the prefix one
            turn shorter, and ``depth`` is the number of turns. ``turn_digest`` and ``tokens`` describe the last
            turn. For the conversations that start with the prefix, ``conv_id`` is the smallest id, ``n_convs`` is
            the count and ``n_ends`` is the number that end there; ``parent_conv_id`` is the parent's ``conv_id``.
            ``n_children`` counts the direct children. Over the subtree, including the node itself, ``n_leaves``
            counts the leaves and ``saved_tokens`` sums ``(n_convs - 1) * tokens``.
        ends: The ``conv_ids`` that end at each ``node``, one row per ``shard``. Ids ascend within and across shards.
    """

    nodes: DataFrame
    ends: DataFrame


class _Conversation(NamedTuple):
    conv_id: int
    digests: list[bytes]
    tokens: list[int]


def turn_digest() -> Column:
    """Hash a row's ``role`` and ``text`` into the digest that identifies the turn. Nulls are treated as empty."""
    role, text = (F.coalesce(F.col(column), F.lit("")) for column in ("role", "text"))
    hash_input = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.left(F.sha2(hash_input, 256), F.lit(2 * DIGEST_BYTES))).alias(
        "turn_digest"
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_conversations: int = SHARD_CONVERSATIONS,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, which has the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may list additional ``conv_id``s; those without turns end at the root, which has depth 0 and no
    parent. ``tokens`` is a turn's cost and must depend only on its role and text; it defaults to the text's byte
    length.

    A null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are dropped.
    A null ``turn`` sorts first, ties on ``turn`` are broken by digest, and a duplicate row counts as an extra turn.
    Input with no conversations produces no nodes. Other columns are ignored. All digests of a conversation are
    processed by a single task.
    """
    cost = F.coalesce(
        (F.octet_length("text") if tokens is None else tokens).cast("long"), F.lit(0)
    ).alias("tokens")
    inputs = [turns.select("conv_id", "turn", turn_digest(), cost)]
    inputs += (
        [] if conversations is None else [conversations.select("conv_id").distinct()]
    )
    digests = materialize_by_column(union_all(inputs).where("conv_id IS NOT NULL"))
    sorted_turns = (
        digests.repartitionByRange("conv_id")
        .sortWithinPartitions("conv_id", "turn", "turn_digest")
        .drop("turn")
    )

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_build_shard_nodes, _iter_shards(batches, shard_conversations))

    shard_nodes = materialize_by_column(
        sorted_turns.mapInArrow(build_partition_nodes, _SHARD_NODE_SCHEMA)
    )
    merged_nodes = materialize_by_column(
        shard_nodes.groupBy("node", "depth", "turn_digest", "tokens").agg(
            F.expr("min(first_member) AS conv_id"),
            F.expr("sum(members) AS n_convs"),
            F.expr("sum(size(ends)) AS n_ends"),
        )
    ).hint("merge")
    enriched = shard_nodes.select(
        "shard", "place", "parent_place", "node", "first_member"
    ).join(merged_nodes, "node")
    partial_sums = (
        enriched.drop("depth", "turn_digest")
        .groupBy("shard")
        .applyInArrow(_subtree_partial_sums, _PARTIAL_SUM_SCHEMA)
    )
    subtree_totals = partial_sums.groupBy("node", "parent", "parent_conv_id").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_children", "n_leaves", "saved_tokens")
        )
    )
    ends = shard_nodes.where("size(ends) > 0").selectExpr(
        "node", "shard", "ends AS conv_ids"
    )
    return PrefixTrie(merged_nodes.join(subtree_totals, "node"), ends)


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, joined from the ``turns`` used to build the trie."""
    turn_lookup = turns.select(turn_digest(), "role", "text").fillna("").distinct()
    return nodes.join(materialize_by_column(turn_lookup), "turn_digest", "left")


def end_digests(ends: DataFrame) -> DataFrame:
    """Return the hex SHA-256 of the ascending, comma-separated conversation ids of each ``node`` in ``ends``.

    Hashing is sequential, so a single task streams all of a node's id lists, holding only a few in memory at a time.
    """

    def hash_node_ids(node_rows: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(node_rows)[1])
        for _, ids in node_rows:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            (node, hash_node_ids(node_rows))
            for node, node_rows in groupby(_rows(batches), itemgetter(0))
        )
        for chunk in batched(digests, SHARD_CONVERSATIONS):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["node", "ends_sha256"]
            )

    sorted_ends = ends.repartition("node").sortWithinPartitions("node", "shard")
    serialized_ids = sorted_ends.selectExpr(
        "node", "binary(array_join(conv_ids, ',')) AS ids"
    )
    return serialized_ids.mapInArrow(compute_digests, "node binary, ends_sha256 string")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_conversations: int
) -> Iterator[list[_Conversation]]:
    """Split sorted turns into shards, yielding each once it reaches ``max_conversations`` or ``SHARD_TURNS``."""
    shard, num_turns = [], 0
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        turn_rows = [row for row in rows if row[1] is not None]
        shard.append(
            _Conversation(
                conv_id, [row[1] for row in turn_rows], [row[2] for row in turn_rows]
            )
        )
        num_turns += len(turn_rows)
        if len(shard) >= max_conversations or num_turns >= SHARD_TURNS:
            yield shard
            shard, num_turns = [], 0
    if shard:
        yield shard


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_bit(bits)
        bits &= bits - 1


def _build_shard_nodes(shard: list[_Conversation]) -> pa.RecordBatch:
    """Build one shard's trie nodes, parents before children, as a batch matching ``_SHARD_NODE_SCHEMA``."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    by_length: dict[int, int] = defaultdict(int)
    for bit, conversation in enumerate(shard):
        by_length[len(conversation.digests)] |= 1 << bit
        for turn in enumerate(conversation.digests):
            postings[turn] |= 1 << bit

    nodes, ends = [], []
    stack = [((1 << len(shard)) - 1, -1, ROOT_DIGEST, 0, b"", 0)]
    while stack:
        members, parent_index, node, depth, digest, tokens = stack.pop()
        index, min_id, ending = (
            len(nodes),
            shard[_lowest_bit(members)].conv_id,
            members & by_length.get(depth, 0),
        )
        nodes.append(
            (
                shard[0].conv_id,
                index,
                parent_index,
                node,
                depth,
                digest,
                tokens,
                min_id,
                members.bit_count(),
            )
        )
        ends.append([shard[bit].conv_id for bit in _iter_set_bits(ending)])
        unassigned = members ^ ending
        while unassigned:
            representative = shard[_lowest_bit(unassigned)]
            turn = representative.digests[depth]
            child_members = members & postings[depth, turn]
            child_id = hashlib.blake2b(node + turn, digest_size=DIGEST_BYTES).digest()
            stack.append(
                (
                    child_members,
                    index,
                    child_id,
                    depth + 1,
                    turn,
                    representative.tokens[depth],
                )
            )
            unassigned ^= child_members
    column_names = [column.split()[0] for column in _SHARD_NODE_SCHEMA.split(", ")]
    return pa.record_batch(
        [*map(pa.array, zip(*nodes)), pa.array(ends, pa.list_(pa.int64()))],
        column_names,
    )


def _subtree_partial_sums(shard: pa.Table) -> pa.Table:
    """Compute partial subtree sums for every node in a shard, counting only the nodes that the shard owns."""
    nodes = shard.sort_by("place").to_pandas()
    owned = nodes.first_member == nodes.conv_id
    parents = nodes.parent_place.tolist()
    leaf_counts = (owned & (nodes.n_ends == nodes.n_convs)).astype(int).tolist()
    saved_tokens = (owned * (nodes.n_convs - 1) * nodes.tokens).tolist()
    child_counts = [0] * len(nodes)
    for index, is_owned in reversed(list(enumerate(owned))[1:]):
        child_counts[parents[index]] += is_owned
        leaf_counts[parents[index]] += leaf_counts[index]
        saved_tokens[parents[index]] += saved_tokens[index]
    node_ids = pa.array(nodes.node)
    parent_indices = pa.array([None, *parents[1:]], pa.int64())
    return pa.table(
        {
            "node": node_ids,
            "parent": node_ids.take(parent_indices),
            "parent_conv_id": pa.array(nodes.conv_id).take(parent_indices),
            "n_children": child_counts,
            "n_leaves": leaf_counts,
            "saved_tokens": saved_tokens,
        }
    )
