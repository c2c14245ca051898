"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Distinct shingle sets are assigned to buckets (the ``shelf`` column). Each bucket falls within one band of set sizes
and is split into cells of bounded size. A tile pairs a cell with another cell of the same bucket, or with a bounded
batch of guest sets from buckets in the same or an adjacent band. Within a tile, the Hamming distance between two
sets' signatures gives an upper bound on their overlap (Sandes, Teodoro and Melo, "Bitmap Filter", 2020), and only
the pairs that can still reach the threshold are verified by intersecting their sorted arrays.

Comparing all buckets in a band would be quadratic in the corpus size, so two buckets are compared only if they share
enough of their sets' rarest shingles, as any two similar sets must (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). None of these steps introduces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.llm import arrays, shingles
from tabletwin.llm.columns import row_struct
from tabletwin.llm.groups import (
    MAX_BROADCAST_CLASSES,
    TILE_LINKS_SCHEMA,
    find_components,
    condense_tile_links,
    with_groups,
)
from tabletwin.runtime import (
    broadcast_if_small,
    materialize,
    materialize_by_column,
    union_all,
)

CELL_SETS = 256
CELL_SHINGLES = 1 << 17
SIGNATURE_BITS_PER_SHINGLE = 4
SHINGLES_PER_WITNESS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and the minimum Jaccard similarity (``percent``) for two texts to be linked."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must lie between 1 and 100."
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the rarest-first prefix length covering the first ``1 + size // 32`` shingles shared with any match."""
        return np.minimum(
            size, size - self.least_overlap(size) + 1 + size // SHINGLES_PER_WITNESS
        )

    def witnesses(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum prefix overlap between a set and its smallest possible match."""
        return 1 + self.least_overlap(size) // SHINGLES_PER_WITNESS

    def band(self, size: Column) -> Column:
        """Return the band for a set size.

        Bands are slightly wider than the maximum size ratio of linked sets, so a link spans at most two bands.
        """
        return F.floor(F.log(size) / math.log(100.5 / self.percent))


def _member_key() -> Column:
    """Build the key that identifies a row and orders it within its group: id (nulls last), then text hash."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")
    ).alias("member")


def _with_shingle_features(
    rows: DataFrame,
    config: SimilarityConfig,
    frequency_levels: Broadcast,
    whole_sets: bool,
) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``witnesses``, ``prefix`` and either ``shingles`` or ``fingerprint``."""

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingles.shingle_sets(batch["text"], config.words)
        sizes = np.array([len(hashes) for hashes in sets])
        lengths = config.prefix_length(sizes)
        prefixes = [
            shingles.rarest_shingles(hashes, frequency_levels.value, length)
            for hashes, length in zip(sets, lengths)
        ]
        columns = {name: batch[name] for name in batch.schema.names if name != "text"}
        columns |= {
            "size": sizes,
            "witnesses": config.witnesses(sizes),
            "prefix_length": lengths,
        }
        columns["prefix"] = arrays.list_array(
            np.concatenate(prefixes), arrays.offsets_of(lengths)
        )
        if whole_sets:
            columns["shingles"] = [hashes.tobytes() for hashes in sets]
        else:
            columns["fingerprint"] = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
        return pa.record_batch(columns)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            featurize_batch(batch[chunk])
            for batch in batches
            for chunk in arrays.iter_chunks(batch["text"])
        )

    feature_ddl = (
        "size bigint, witnesses bigint, prefix_length bigint, prefix array<bigint>"
    )
    schema = f"{rows.drop('text').schema.toDDL()}, {feature_ddl}, {'shingles' if whole_sets else 'fingerprint'} binary"
    return rows.mapInArrow(featurize_batches, schema)


def _filter_by_shared_prefix(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the classes with enough prefix shingles that also occur in another class's prefix."""
    duplicated = classes.filter("copies > 1").selectExpr(
        "fingerprint", "node AS stand_in"
    )
    joined = features.join(
        broadcast_if_small(duplicated, MAX_BROADCAST_CLASSES), "fingerprint", "left"
    )
    postings = joined.filter("node = coalesce(stand_in, node)").select(
        "node", F.explode("prefix").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unshared = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    candidates = classes.join(unshared, "node", "left").filter(
        "prefix_length - coalesce(unshared, 0) >= witnesses"
    )
    return candidates.select(F.col("first").alias("member"), "node", "copies")


def _with_anchor_shingles(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the candidate sets with their size ``band``, ``shared`` prefix shingles and ``anchor``.

    The anchor is the most frequent of the shared shingles, so near duplicates tend to have the same one.
    """
    postings = sets.select(
        "node", "size", "witnesses", F.explode("prefix").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    return materialize(
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "size", "witnesses")
        .agg(
            F.max(F.struct("count", "shingle"))["shingle"].alias("anchor"),
            F.collect_list("shingle").alias("shared"),
        )
        .filter("size(shared) >= witnesses")
        .withColumns(
            {"band": config.band(F.col("size")), "component": F.lit(None).cast("long")}
        )
    )


def _assign_buckets(anchored: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set a bucket (``shelf``) by band and known component or anchor, then hash it to a ``cell``."""
    bucketed = anchored.withColumn(
        "shelf", F.xxhash64(F.coalesce("component", "anchor"), "band")
    )
    load = (
        F.sum(F.greatest(F.col("size"), F.lit(CELL_SHINGLES // cell_sets)))
        / CELL_SHINGLES
    )
    loads = broadcast_if_small(
        bucketed.groupBy("shelf").agg(load.alias("load")), MAX_BROADCAST_CLASSES
    )
    return bucketed.join(loads, "shelf").selectExpr(
        "*", "ceil(load) AS cells", "pmod(xxhash64(node), cells) AS cell"
    )


def _replicate_postings_by_block(
    postings: DataFrame, buckets_per_block: int
) -> DataFrame:
    """Hash each shingle's postings into blocks (``own``) and replicate each posting once per block (``other``).

    Joining on both block columns splits a skewed shingle into many join keys of about ``buckets_per_block`` rows.
    """
    block_counts = postings.groupBy("shingle").agg(
        F.ceil(F.count("*") / buckets_per_block).alias("blocks")
    )
    skewed_shingles = broadcast_if_small(
        block_counts.filter("blocks > 1"), MAX_BROADCAST_CLASSES
    )
    return (
        postings.join(skewed_shingles, "shingle", "left")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(place.shelf, blocks) AS own",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
    )


def _candidate_bucket_pairs(bucketed: DataFrame, buckets_per_block: int) -> DataFrame:
    """Return the bucket pairs that could contain a link, with the larger bucket as ``host``.

    Pairs already known to be in the same connected component are skipped.
    """
    postings = materialize(
        bucketed.selectExpr(
            "struct(load, shelf, band, component) AS place",
            "witnesses",
            "explode(shared) AS shingle",
        )
        .groupBy("shingle", "place")
        .agg(F.min("witnesses").alias("witnesses"), F.count("*").alias("holders"))
    )
    host_postings = _replicate_postings_by_block(
        postings, buckets_per_block
    ).withColumnRenamed("place", "host")
    guest_postings = host_postings.selectExpr(
        "shingle",
        "other AS own",
        "own AS other",
        "host AS guest",
        "witnesses AS guest_witnesses",
    )
    return (
        host_postings.join(guest_postings, ["shingle", "own", "other"])
        .filter(
            "(host > guest OR host.shelf = guest.shelf AND holders > 1) AND abs(host.band - guest.band) <= 1"
        )
        .filter("(host.component = guest.component) IS NOT TRUE")
        .groupBy("host", "guest")
        .agg(
            F.expr("count(*) >= min(greatest(witnesses, guest_witnesses)) AS possible")
        )
        .filter("possible")
        .selectExpr(
            "host.shelf AS host",
            "ceil(host.load) AS host_cells",
            "guest.shelf",
            "guest.load",
        )
    )


def _assign_tiles(bucketed: DataFrame, buckets_per_block: int) -> DataFrame:
    """Assign each ``node`` to its tiles. ``tile`` is ``[host, left, right]`` and ``side`` is true for the right side.

    ``left`` is a cell of the host bucket. ``right`` is also a host cell or, if negative, a batch of guest sets. Guest
    sets from all buckets are pooled, so a large host is replicated once per batch rather than once per guest.
    """
    pairs = materialize(_candidate_bucket_pairs(bucketed, buckets_per_block))
    cross_pairs = pairs.filter("shelf != host")
    batch_counts = broadcast_if_small(
        cross_pairs.groupBy("host").agg(F.expr("ceil(sum(load)) AS parties")),
        MAX_BROADCAST_CLASSES,
    )
    roles = union_all(
        [
            pairs.filter("shelf = host").selectExpr(
                "shelf", "host", "'neighbour' AS role", "host_cells AS tiles"
            ),
            batch_counts.selectExpr(
                "host AS shelf", "host", "'host' AS role", "parties AS tiles"
            ),
            cross_pairs.join(batch_counts, "host").selectExpr(
                "shelf", "host", "'guest' AS role", "host_cells AS tiles", "parties"
            ),
        ]
    )
    replicated = bucketed.join(materialize(roles), "shelf").selectExpr(
        "*", "explode(sequence(0L, tiles - 1)) AS nth"
    )
    return replicated.selectExpr(
        "node",
        """CASE role WHEN 'neighbour' THEN array(host, least(cell, nth), greatest(cell, nth))
                     WHEN 'host' THEN array(host, cell, -1 - nth)
                     ELSE array(host, nth, -1 - pmod(xxhash64(node), parties))
           END AS tile""",
        "role = 'guest' OR role = 'neighbour' AND cell > nth AS side",
    )


def _assign_tree_tiles(bucketed: DataFrame) -> DataFrame:
    """Like :func:`_assign_tiles`, but only pair cell n of a multi-cell bucket with its parent, cell n // 2."""
    replicated = bucketed.filter("cells > 1").selectExpr(
        "*", "explode(array_distinct(array(cell, 2 * cell, 2 * cell + 1))) AS nth"
    )
    return replicated.filter("nth < cells").selectExpr(
        "node", "array(shelf, nth, nth DIV 2) AS tile", "nth != cell AS side"
    )


def _bitmap_signatures(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting the bit that each shingle hashes to."""
    width = max(64, 1 << int(SIGNATURE_BITS_PER_SHINGLE * sizes.max() - 1).bit_length())
    bits = np.zeros((len(sizes), width), bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), values & (width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _join_tile(left: list[dict], right: list[dict], percent: int) -> pa.RecordBatch:
    """Run a similarity join of ``left`` with ``right``, or a self-join of ``left`` if ``right`` is empty."""
    members = left + right
    sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
    sizes = np.array([len(hashes) for hashes in sets])
    signatures = _bitmap_signatures(np.concatenate(sets), sizes)

    def find_matches(i: int) -> np.ndarray:
        start = len(left) if right else i + 1
        size_sums = sizes[i] + sizes[start:]
        # Each differing bit implies a shingle that is in only one of the two sets.
        hamming_distances = np.bitwise_count(signatures[i] ^ signatures[start:]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2, np.minimum(sizes[i], sizes[start:])
        )
        candidates = start + np.flatnonzero(
            100 * max_overlap >= percent * (size_sums - max_overlap)
        )
        if not len(candidates):
            return candidates
        probes = np.concatenate([sets[j] for j in candidates])
        found = sets[i].take(np.searchsorted(sets[i], probes), mode="clip") == probes
        overlap = np.add.reduceat(
            found, arrays.offsets_of(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap >= percent * (sizes[i] + sizes[candidates] - overlap)
        ]

    matches = [find_matches(i) for i in range(len(left))]
    nodes, copies = (
        np.array([member[field] for member in members]) for field in ("node", "copies")
    )
    left_indices = np.repeat(np.arange(len(left)), list(map(len, matches)))
    return condense_tile_links(nodes, copies, left_indices, np.concatenate(matches))


def _join_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["left"], batch["right"])
        yield pa.concat_batches(
            [_join_tile(left.as_py(), right.as_py(), percent) for left, right in tiles]
        )


def _links_in(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Group the sets by the tile assignments in ``seats`` and find the links within each tile."""
    member = F.struct("node", "copies", "shingles")
    side = F.col("side")
    # Tiles are expensive relative to their size in bytes, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        sets.join(broadcast_if_small(seats, MAX_BROADCAST_CLASSES), "node")
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .agg(
            F.collect_list(F.when(~side, member)).alias("left"),
            F.collect_list(F.when(side, member)).alias("right"),
        )
        .filter("size(left) > 0 AND (size(right) > 0 OR tile[1] = tile[2])")
    )
    return tiles.select("left", "right").mapInArrow(
        partial(_join_tiles, percent=percent), TILE_LINKS_SCHEMA
    )


def _links(
    sets: DataFrame, config: SimilarityConfig, cell_sets: int, every_link: bool
) -> DataFrame:
    """Return all links if ``every_link`` is set, otherwise enough to produce the same connected components.

    In the latter case, the cells of each multi-cell bucket are first joined along a binary tree. The resulting large
    components get their own buckets, whose cells need no further comparison with each other, so a very large group of
    near duplicates takes linear time.
    """
    anchored = _with_anchor_shingles(sets, config)
    bucketed = _assign_buckets(anchored, cell_sets)
    if every_link or bucketed.filter("cells > 1").isEmpty():
        return _links_in(_assign_tiles(bucketed, cell_sets), sets, config.percent)
    tree_links = materialize(
        _links_in(_assign_tree_tiles(bucketed), sets, config.percent)
    )
    components = find_components(tree_links)
    large_components = (
        components.groupBy("component").count().filter(F.col("count") > cell_sets // 2)
    )
    known_components = components.join(
        broadcast_if_small(large_components, MAX_BROADCAST_CLASSES),
        "component",
        "left_semi",
    )
    bucketed = _assign_buckets(
        materialize(anchored.drop("component").join(known_components, "node", "left")),
        cell_sets,
    )
    return tree_links.unionByName(
        _links_in(_assign_tiles(bucketed, cell_sets), sets, config.percent)
    )


def _group_members(
    docs: DataFrame, config: SimilarityConfig, cell_sets: int, every_link: bool
) -> DataFrame:
    """Return each row's ``member``, ``size`` and ``leader``. ``n_links`` is exact only if ``every_link`` is set."""
    texts = docs.select(_member_key(), "text")
    frequency_levels = shingles.frequency_levels(
        shingles.count_shingles(docs, config.words)
    )
    frequency_levels = docs.sparkSession.sparkContext.broadcast(frequency_levels)
    features = _with_shingle_features(texts, config, frequency_levels, whole_sets=False)
    features = materialize_by_column(
        features.withColumn("node", F.monotonically_increasing_id())
    )
    classes = materialize(
        features.filter("size > 0")
        .groupBy("fingerprint", "witnesses", "prefix_length")
        .agg(
            F.min("node").alias("node"),
            F.min("member").alias("first"),
            F.count("*").alias("copies"),
        )
    )
    candidates = broadcast_if_small(
        _filter_by_shared_prefix(features, classes), MAX_BROADCAST_CLASSES
    )
    # Shingle sets are larger than their texts, so materialize full sets only for the few remaining candidates.
    candidate_texts = (
        texts.join(candidates, "member")
        .select("node", "copies", "text")
        .dropDuplicates(["node"])
    )
    sets = materialize_by_column(
        _with_shingle_features(
            candidate_texts, config, frequency_levels, whole_sets=True
        )
    )
    links = _links(sets, config, cell_sets, every_link)
    return with_groups(features.select("member", "size", "fingerprint"), classes, links)


def jaccard_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and ``n_links`` counts the
    other rows linked to it directly. Counting requires verifying every link between distinct texts, so disable it when
    only the groups are needed. Shingles are compared by 64-bit hash. ``cell_sets`` controls the tile size and does not
    affect the result.

    A text that is null or has no words has no shingles and no links. Texts are never truncated, and the threshold is
    inclusive. Rows with the same id are treated as separate documents. Null ids are ignored when choosing
    ``component_id``, which is null only if every id in the group is null. Empty input gives empty output, and other
    columns are ignored.
    """
    columns = [
        "member.doc_id",
        "size AS n_shingles",
        "coalesce(leader, member).doc_id AS component_id",
    ]
    return _group_members(docs, config, cell_sets, count_links).selectExpr(
        *columns, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_groups` group, or one copy if that row is duplicated."""
    grouped = _group_members(docs, config, CELL_SETS, every_link=False).filter(
        "leader IS NOT NULL"
    )
    key_counts = materialize(
        grouped.groupBy("member", F.expr("member = leader AS leads")).count()
    )
    duplicates = key_counts.filter("NOT leads OR count > 1")
    repeated_leaders = key_counts.filter("leads AND count > 1")
    keyed_docs = docs.select(row_struct(docs), _member_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select("member"), MAX_BROADCAST_CLASSES),
        "member",
        "left_anti",
    )
    if not repeated_leaders.isEmpty():
        leaders = keyed_docs.join(
            broadcast_if_small(
                repeated_leaders.select("member"), MAX_BROADCAST_CLASSES
            ),
            "member",
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(leaders.dropDuplicates(["member"]))
    return deduplicated.select("row.*")
