"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding a consistent selection.

The trees predict whether a node's subtree contains main text. Used independently, these predictions could keep a
paragraph inside a rejected comment section, so the decoder selects the highest-scoring set of nodes in which every
selected node's parent is also selected. Weights for the hashed attribute and text tokens are learned first, and
their per-node sums are used as features for the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.llm import arrays
from tabletwin.llm.boosting import BoostedTrees, fit_trees
from tabletwin.llm.dom import Forest
from tabletwin.llm.lexicon import TokenBags, Lexicon, fit_lexicon
from tabletwin.runtime import materialize

MAX_TRAINING_PAGES = 3000
MAX_NODES_PER_PAGE = 400
SHORT_BLOCK_CHARS = range(1, 200)
NUM_TREES = 130
MAX_TREE_DEPTH = 6


class Extractor(NamedTuple):
    """Extraction model: boilerplate weights for element ``names`` and text ``words``, and the boosted ``trees``."""

    names: Lexicon
    words: Lexicon
    trees: BoostedTrees | None = None

    def features(self, forest: Forest) -> np.ndarray:
        """Return the forest's features, rounded to half precision to match the training examples."""
        num_nodes = len(forest.texts)
        raw_features = forest.features(
            self.names.sums(forest.names(), num_nodes),
            self.words.sums(forest.words(), num_nodes),
        )
        return (
            raw_features.clip(max=np.finfo(np.float16).max)
            .astype(np.float16)
            .astype(np.float32)
        )


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the sum of ``log_odds``, selecting a node only if its parent is selected.

    Parents must precede their children.
    """
    parent_ids = parents.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(parent_ids))):
        if gains[node] > 0 and parent_ids[node] >= 0:
            gains[parent_ids[node]] += gains[node]
    selected: list[bool] = []
    for parent, gain in zip(parent_ids, gains):
        selected.append(gain > 0 and (parent < 0 or selected[parent]))
    return np.array(selected, bool)


def _sample_labelled_nodes(
    batches: Iterator[pa.RecordBatch], max_nodes: int
) -> Iterator[tuple[Forest, np.ndarray, np.ndarray]]:
    """Yield each chunk's parsed pages, per-node main text labels, and a sample of up to ``max_nodes`` nodes per page."""
    for batch in (
        batch[chunk] for batch in batches for chunk in arrays.iter_chunks(batch["html"])
    ):
        forest = Forest(batch["html"].to_pylist())
        lines = [
            set((text or "").split("\n")) - {""}
            for text in batch["main_text"].to_pylist()
        ]
        labels = (
            forest.in_subtree(
                np.array(
                    [
                        text in lines[page]
                        for page, text in zip(forest.page, forest.texts)
                    ]
                )
            )
            > 0
        )
        nodes_by_page = np.split(
            np.arange(len(labels)), np.flatnonzero(forest.depth == 0)[1:]
        )
        sampled = [
            np.random.default_rng(0).permutation(nodes)[:max_nodes]
            for nodes in nodes_by_page
        ]
        yield forest, labels, np.sort(np.concatenate(sampled))


def _token_examples(
    batches: Iterator[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct tokens of short text blocks and of elements that could be the root of a boilerplate subtree."""
    for forest, labels, sampled in _sample_labelled_nodes(batches, max_nodes):
        is_candidate_root = (
            (forest.chars == 0) & labels[forest.parent.clip(0)] & ~forest.holds_title()
        )
        elements = sampled[is_candidate_root[sampled]]
        blocks = sampled[np.isin(forest.chars[sampled], SHORT_BLOCK_CHARS)]
        for kind, (nodes, bags) in enumerate(
            [(elements, forest.names()), (blocks, forest.words())]
        ):
            node_ids, hashes = (values[np.isin(bags.owners, nodes)] for values in bags)
            vocabulary, token_ids = np.unique(hashes, return_inverse=True)
            node_ids, token_ids = np.divmod(
                arrays.sorted_distinct(node_ids << 32 | token_ids), 1 << 32
            )
            tokens = arrays.list_array(
                vocabulary[token_ids].view(np.int64),
                node_ids.searchsorted([*nodes, len(labels)]),
            )
            yield pa.record_batch(
                {
                    "kind": np.full(len(nodes), kind),
                    "tokens": tokens,
                    "is_clutter": ~labels[nodes],
                }
            )


def _fit_lexicons(examples: pa.Table) -> Extractor:
    """Fit the attribute and word lexicons.

    Word weights are non-negative: an article can cover any topic, so a word can only be evidence of boilerplate.
    """

    def fit_for_kind(kind: int, min_weight: float) -> Lexicon:
        subset = examples.filter(pc.field("kind") == kind)
        example_ids = np.repeat(
            np.arange(len(subset)), pc.list_value_length(subset["tokens"]).to_numpy()
        )
        bags = TokenBags(
            example_ids, pc.list_flatten(subset["tokens"]).to_numpy().view(np.uint64)
        )
        return fit_lexicon(bags, subset["is_clutter"].to_numpy(), min_weight)

    return Extractor(fit_for_kind(0, -np.inf), fit_for_kind(1, 0))


def _node_examples(
    batches: Iterator[pa.RecordBatch], max_nodes: int, lexicons: Extractor
) -> Iterator[pa.RecordBatch]:
    for forest, labels, sampled in _sample_labelled_nodes(batches, max_nodes):
        examples = (
            np.vstack([lexicons.features(forest), labels]).T[sampled].astype(np.float16)
        )
        pages = [
            page.tobytes()
            for page in np.split(
                examples, np.flatnonzero(np.diff(forest.page[sampled])) + 1
            )
        ]
        yield pa.record_batch(
            {"width": [examples.shape[1]] * len(pages), "nodes": pages}
        )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes_per_page: int = MAX_NODES_PER_PAGE,
) -> Extractor:
    """Train an extractor on pages with an ``html`` column and the expected text blocks in ``main_text``.

    The training set is limited to ``max_pages`` pages, sampled by hash, and ``max_nodes_per_page`` nodes per page.
    """
    sample = (
        labelled_pages.select("html", "main_text")
        .orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    repartitioned = materialize(
        sample.repartition(labelled_pages.sparkSession.sparkContext.defaultParallelism)
    )
    tokens = repartitioned.mapInArrow(
        partial(_token_examples, max_nodes=max_nodes_per_page),
        "kind bigint, tokens array<bigint>, is_clutter boolean",
    )
    lexicons = _fit_lexicons(
        tokens.withColumn("order", F.xxhash64("tokens", "is_clutter"))
        .toArrow()
        .sort_by("order")
    )
    build_node_examples = partial(
        _node_examples, max_nodes=max_nodes_per_page, lexicons=lexicons
    )
    pages = sorted(
        repartitioned.mapInArrow(
            build_node_examples, "width bigint, nodes binary"
        ).collect()
    )
    if not pages:
        raise ValueError("An extractor needs at least one labelled page.")
    examples = (
        np.frombuffer(b"".join(page.nodes for page in pages), np.float16)
        .reshape(-1, pages[0].width)
        .T
    )
    return lexicons._replace(
        trees=fit_trees(
            np.ascontiguousarray(examples[:-1], np.float32),
            examples[-1],
            NUM_TREES,
            MAX_TREE_DEPTH,
        )
    )


def extract_page_texts(pages: list[str | None], extractor: Extractor) -> list[str]:
    forest = Forest(pages)
    blocks = [[] for _ in pages]
    is_main_text = decode(
        forest.parent, extractor.trees.log_odds(extractor.features(forest))
    ) & (forest.chars > 0)
    for node, page in zip(
        np.flatnonzero(is_main_text).tolist(), forest.page[is_main_text].tolist()
    ):
        blocks[page].append(forest.texts[node])
    return list(map("\n".join, blocks))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted main ``text`` for every row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Pages are parsed in full regardless of length, depth or malformed markup. A page that is null,
    empty or has no main text yields an empty string, and a node with even odds is excluded. Null ids and URLs pass
    through, and duplicate rows are preserved. Other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in arrays.iter_chunks(batch["html"])
        ):
            texts = pa.array(
                extract_page_texts(batch["html"].to_pylist(), extractor), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return pages.select("page_id", "url", "html").mapInArrow(extract_batches, schema)
