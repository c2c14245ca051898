"""Predefined corpus jobs with the signature ``job(spark, data_dir)``, configured with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    extraction,
    jaccard,
    layouts,
    mixing,
    packing,
    pii,
    prefix_trie,
    search,
    secret_scan,
    spans,
    toxicity,
    warc,
)
from tabletwin.runtime import scratch_dir, spread
from tabletwin.sources.parquet import read_table

BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_PERSONAL_KINDS = ("email", "ip", "card", "phone")
MODERATION_CATEGORIES = ("junk", "toxic")
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
QUERY_STRIDE = 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def prepare_for_text_processing(df: DataFrame) -> DataFrame:
    """Distribute ``df`` across cores and cap the session's Arrow batch size at a few megabytes, unless already set.

    Spark's default lets document batches grow to 64 MB, and each task holds several copies of a batch off-heap.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return spread(df)


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return prepare_for_text_processing(
        read_table(spark, data_dir, table).select(*columns)
    )


def _span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's span counts and digest for ``base_kinds``, plus a list of all its spans.

    Limiting the counts and digest to the base kinds keeps them comparable when rules are added.
    """
    all_spans = F.col("spans")
    return detections.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(all_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_by_kind(all_spans, *base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, keys and tokens in each document."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return _span_report(secret_scan.find_secrets(docs), BASE_SECRET_KINDS)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: addresses and card, account and phone numbers."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return _span_report(pii.find_personal_data(docs), BASE_PERSONAL_KINDS)


def fit_moderation_chain(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the two targets in the ``labels`` table: junk first, then toxic."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic"
    )
    return toxicity.fit_chain(docs, labels, MODERATION_CATEGORIES)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict whether each document is toxic."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_moderation_chain(spark, docs, data_dir))
    return scored.selectExpr(
        "doc_id",
        "rejected AS toxic",
        "probabilities.toxic AS toxic_score",
        "probabilities.junk AS junk_score",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, then read the records back and return their metadata."""
    archive_dir = scratch_dir(spark, "archives")
    warc.write_warc(
        _read(spark, data_dir, "pages", "page_id", "url", "html"), archive_dir
    )
    return warc.read_warc(spark, archive_dir).selectExpr(
        "page_id",
        "IF(record_type = 'revisit', stated_bytes, length(payload)) AS payload_bytes",
        "IF(record_type = 'revisit', substring_index(stated_digest, ':', -1), sha1(payload)) AS payload_digest",
        "record_type",
        "refers_to",
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and mark one per cluster to keep."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text. The pages are unlabelled, so the model is trained on synthetic layouts."""
    extractor = extraction.fit_extractor(layouts.generate_pages(spark))
    texts = extraction.extract_main_text(
        _read(spark, data_dir, "pages", "page_id", "url", "html"), extractor
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 80%."""
    return jaccard.jaccard_groups(
        _read(spark, data_dir, "documents", "doc_id", "text"), count_links=False
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the exact top 20 matches of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search.top_k(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = packing.tokenize_into_pieces(docs)
    return packing.pack(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 1024 tokens."""
    return packing_layout(_read(spark, data_dir, "documents", "doc_id", "text"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "source")
    mix_plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def summarize_shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of the conversations' prefix trie, each with a digest of the ids that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    return nodes.join(
        prefix_trie.end_digests(ends).hint("merge"), "node", "left"
    ).selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language: ``a`` counts the phrase, ``l`` and ``r`` its parts, ``n`` all words."""
    ranked = collocations.find_collocations(
        _read(spark, data_dir, "documents", "doc_id", "lang", "text")
    )
    return ranked.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items they match."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
