"""Test DataFrame builders and brute-force helpers for the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.runtime import create_local_df
from tests.support import physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row member size spans block bits candidates draw copies budget target count col node fingerprint rank tile "
    "score payload digest original source_key bucket terms weight probabilities width a.b"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns that collide with the operators' internal names."""
    return create_local_df(spark, rows, schema).select(
        "*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def make_vectors_df(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "float"
) -> DataFrame:
    return table(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. ``edges`` are index pairs into ``ids``."""
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]


def build_span_report(
    doc_id: int, spans: Sequence[tuple[int, int, str]], kinds: Sequence[str]
) -> tuple:
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    counts = [sum(span[2] == kind for span in spans) for kind in kinds]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))
