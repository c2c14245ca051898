"""The chat turns in this file are synthetic test data."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabletwin.llm import jobs
from tabletwin.llm.prefix_trie import end_digests, prefix_trie, with_turns
from tabletwin.runtime import create_local_df
from tests.llm.support import table
from tests.support import assert_same_rows, tuples

OUTPUT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def make_turns_df(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        subtree_stats = (
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_tokens,
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                *subtree_stats,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return nodes


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(1)
    turns = [
        ("user", "hi"),
        ("user", "hé 🌙"),
        ("use", "rhi"),
        ("assistant", "hi"),
        (None, None),
        ("", ""),
    ]
    shared_turns = rng.choices(turns, k=3)
    generated = {
        n: shared_turns if n % 3 == 0 else rng.choices(turns, k=rng.randint(0, 5))
        for n in range(-20, 400, 2)
    }
    return generated | {
        1: [("user", "long " * 200_000)],
        3: [("user", "long " * 200_000)],
        5: turns * 20,
    }


def make_conversation_dfs(spark, conversations):
    rows = [
        (n, 3 * turn or None, *message)
        for n, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rows.append((None, 0, "user", "nobody's"))
    random.Random(2).shuffle(rows)
    return make_turns_df(spark, rows), create_local_df(
        spark, [(n,) for n in [*conversations, 0, None]], "conv_id bigint"
    )


@pytest.mark.parametrize("shard_conversations", [1, 7])
def test_trie_is_independent_of_shard_size(
    spark, conversations, shard_conversations, as_if_large
):
    nodes_df, ends_df = prefix_trie(
        *make_conversation_dfs(spark, conversations),
        shard_conversations=shard_conversations,
    )
    actual_df = nodes_df.join(end_digests(ends_df), "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
    assert_same_rows(
        actual_df.select(*OUTPUT_COLUMNS, "ends_sha256"), brute_force(conversations)
    )
    assert ends_df.agg(F.max(F.size("conv_ids"))).first()[0] <= shard_conversations


def test_report_matches_brute_force(spark, conversations):
    assert_same_rows(
        jobs.summarize_shared_prefixes(*make_conversation_dfs(spark, conversations)),
        brute_force(conversations),
    )


def test_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    turns = [
        (0, "user", "b"),
        (0, "user", "a"),
        (1, "assistant", "c d"),
        (1, "assistant", "c d"),
    ]
    turns_df = make_turns_df(
        spark, [(1, *turn) for turn in turns] + [(2, *turn) for turn in reversed(turns)]
    )
    nodes_df = with_turns(
        prefix_trie(turns_df, tokens=F.size(F.split("text", " "))).nodes, turns_df
    ).orderBy("depth")
    assert tuples(nodes_df.select("n_convs", "saved_tokens")) == [
        (2, 6),
        (2, 6),
        (2, 5),
        (2, 4),
        (2, 2),
    ]
    node_ids, parent_ids, texts = zip(
        *tuples(nodes_df.select("node", "parent", "text"))
    )
    assert parent_ids == (None, *node_ids[:-1])
    assert (
        texts[0] is None
        and sorted(texts[1:3]) == ["a", "b"]
        and texts[3:] == ("c d", "c d")
    )


def test_empty_input_returns_no_nodes(spark):
    assert jobs.summarize_shared_prefixes(make_turns_df(spark, [])).isEmpty()
    assert_same_rows(
        jobs.summarize_shared_prefixes(*make_conversation_dfs(spark, {0: []})),
        brute_force({0: []}),
    )
