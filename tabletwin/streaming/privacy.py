"""Masking, redaction and scanning of streaming data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.functions.text import redact
from tabletwin.operators.scanning import DenyList, count_rule_violations
from tabletwin.operators.skew import lookup
from tabletwin.streaming.sinks import AppendTable, UpsertTable


def with_parent_exists_flag(
    batch_df: DataFrame, key: str, parent_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Flag whether each row's ``key`` exists in ``parent_keys``, which must be a single column of distinct values.

    Hot keys use a broadcast join, so their rows are not shuffled.
    """
    lookup_df = parent_keys.toDF(key).withColumn(flag_col, F.lit(True))
    return (
        lookup(batch_df, lookup_df, key)
        .fillna({flag_col: False})
        .select(*map(quoted, batch_df.columns), flag_col)
    )


def build_redacted_log(
    logs: DataFrame,
    id_col: str,
    message_col: str,
    sensitive_names: Iterable[str],
    folder: str,
) -> AppendTable:
    """Build a deduplicated log table. Messages are redacted before they reach a shuffle, the state store or the table.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state keeps one ID per message.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate within each Arrow batch first, since streaming ``dropDuplicates`` shuffles every duplicate."""
        for batch in batches:
            ids = batch[id_col]
            yield batch.take(pc.index_in(ids.unique(), ids))

    redacted = logs.withColumn(
        message_col, redact(quoted(message_col), sensitive_names)
    )
    return AppendTable(
        redacted.mapInArrow(deduplicate_batches, redacted.schema).dropDuplicates(
            [id_col]
        ),
        folder,
    )


def monitor_risky_scripts(
    scripts: DataFrame,
    text_col: str,
    id_col: str,
    folder: str,
    deny_list: DenyList = DenyList(),
) -> UpsertTable:
    """Maintain running counts of the lines and scripts that violate each rule."""
    return UpsertTable(
        count_rule_violations(scripts, text_col, id_col, deny_list), folder, ["rule"]
    )
