"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages but the last preserve the input columns, including any extra ones. No
stage truncates its input text, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.llm import jaccard, jobs, mixing, pii, secret_scan, toxicity
from tabletwin.runtime import materialize_by_column
from tabletwin.sources.parquet import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents.

    Null and empty texts are kept. One toxic passage drops the whole document, and duplicate rows get the same result.
    """
    docs = jobs.prepare_for_text_processing(docs)
    return toxicity.drop_toxic(docs, jobs.fit_moderation_chain(spark, docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null and empty texts are never treated as duplicates. Identical rows that contain words are reduced to one.
    """
    return jaccard.drop_near_duplicates(jobs.prepare_for_text_processing(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders, merging overlapping spans.

    All rows are kept, including duplicates and null texts. ``n_chars`` is recomputed from the redacted text.
    """
    redacted = secret_scan.redact_secrets(
        jobs.prepare_for_text_processing(docs), also=pii.personal_spans
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to reach each source's target share, preserving document ids.

    A null source is its own source, null or empty texts count as zero words, and duplicate rows count separately.
    """
    weights = mixing.cyclic_weights(jobs.SOURCE_WEIGHTS)
    return mixing.mix(
        jobs.prepare_for_text_processing(docs),
        weights,
        jobs.MIX_BUDGET,
        jobs.MAX_EPOCHS,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, returning one row per chunk for each occurrence of a document in the mix.

    A null or empty text yields only the end token, and a long text is split into as many chunks as needed.
    """
    return jobs.packing_layout(jobs.prepare_for_text_processing(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_by_column(stage(spark, docs, sf_dir))
    return docs
