"""Streaming ingestion of files and rows into staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabletwin.functions.sql import quoted
from tabletwin.runtime import clone_session, create_local_df
from tabletwin.sources import csv_types, files
from tabletwin.sources.csv_records import RECORD_SCHEMA, read_records_from_paths
from tabletwin.streaming.sinks import BatchTable

FILES_PER_BATCH = 10_000
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class CsvStagingStream:
    """Stages each CSV file in ``landing_folder`` exactly once, validating it against a declared schema.

    The stream carries only file metadata, so each micro-batch uses the batch CSV reader, which splits large files.
    Accepted and rejected records share one table, so they are committed atomically.
    """

    def __init__(
        self, spark: SparkSession, landing_folder: str, schema: StructType, folder: str
    ) -> None:
        files.make_folder(spark, landing_folder)
        # Cap listing parallelism to limit driver overhead: Spark would otherwise run one listing task per file.
        spark = clone_session(spark)
        spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        options = {"maxFilesPerTrigger": FILES_PER_BATCH, "recursiveFileLookup": True}
        reader = spark.readStream.format("binaryFile").options(**options)
        file_stream = (
            reader.schema(BINARY_FILE_SCHEMA)
            .load(files.without_globbing(landing_folder))
            .select("path", "length")
        )
        self._schema, self._table = schema, BatchTable(
            file_stream, folder, self._sorted_out
        )
        self.writer = self._table.writer

    def staged(self, spark: SparkSession) -> DataFrame:
        return (
            self._table.read(spark)
            .filter("is_accepted")
            .select("file_id", "accepted.*")
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return (
            self._table.read(spark)
            .filter("NOT is_accepted")
            .select("file_id", "rejected.*")
        )

    def _sorted_out(self, files_df: DataFrame) -> DataFrame:
        spark = files_df.sparkSession
        file_sizes = dict(
            files_df.coalesce(spark.sparkContext.defaultParallelism).collect()
        )
        empty_df = create_local_df(spark, [], RECORD_SCHEMA)
        records = (
            read_records_from_paths(spark, list(file_sizes), sum(file_sizes.values()))
            if file_sizes
            else empty_df
        )
        return csv_types.with_rejection_reason(records, self._schema).selectExpr(
            "file_id",
            "reason IS NULL AS is_accepted",
            f"IF(reason IS NULL, struct({', '.join(csv_types.build_cast_exprs(self._schema))}), NULL) AS accepted",
            "IF(reason IS NULL, NULL, struct(file, record_no, fields, reason)) AS rejected",
        )


def keep_latest_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], folder: str
) -> BatchTable:
    """Keep the latest row per ``key`` by ``order_cols``, regardless of arrival order, with a ``deliveries`` count.

    The query is stateless: each micro-batch appends its latest rows and counts, and the same aggregation merges them.
    """
    other_cols = [column for column in df.columns if column not in (key, *order_cols)]

    def deduplicate(candidates: DataFrame) -> DataFrame:
        latest_df = candidates.groupBy(quoted(key)).agg(
            F.max(F.struct(*map(quoted, [*order_cols, *other_cols]))).alias("_winner"),
            F.sum("deliveries").alias("deliveries"),
        )
        return latest_df.select("*", "_winner.*").select(
            *map(quoted, df.columns), "deliveries"
        )

    return BatchTable(
        df.withColumn("deliveries", F.lit(1).cast("bigint")),
        folder,
        deduplicate,
        deduplicate,
    )
