"""Table sinks for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabletwin.functions.sql import quoted
from tabletwin.sources import files
from tabletwin.sources.store import TableStore

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that stores its checkpoint under ``folder`` and resumes from it on restart."""
    return stream.writeStream.option(
        "checkpointLocation", files.join(folder, "progress")
    )


class AppendTable:
    """An append-only Parquet sink."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self._schema = stream.schema
        self._path = files.join(folder, "table")
        self.writer = (
            checkpointed_writer(stream, folder)
            .format("parquet")
            .option("path", self._path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._path)


class BatchTable:
    """A sink that transforms each micro-batch with ``prepare`` and appends the result exactly once.

    ``merge`` combines rows across micro-batches. It runs on read and during compaction, so it must accept its own
    output. With merge-on-read, write cost scales with the size of the batch rather than the size of the table.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        prepare: Transform = _identity,
        merge: Transform = _identity,
    ) -> None:
        self._schema = stream.schema
        self._path = files.join(folder, "table")
        self._prepare, self._merge = prepare, merge
        self.writer = (
            checkpointed_writer(stream, folder)
            .outputMode("update")
            .foreachBatch(self.add)
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently: replaying it after a restart leaves the table unchanged."""
        store = TableStore(batch_df.sparkSession, self._path)
        # Write replayed batches too: Spark only commits aggregation state when the batch's rows are consumed.
        part = store.write("rows", self._prepared(batch_df, batch_id))
        if batch_id > store.notes.get("last_batch", -1):
            store.commit(
                {"rows": store.with_part("rows", part, self._merge)},
                {"last_batch": batch_id},
            )

    def read(self, spark: SparkSession) -> DataFrame:
        store = TableStore(spark, self._path)
        if "rows" not in store.parts:
            return self._prepared(spark.createDataFrame([], self._schema), 0)
        return self._merge(store.read("rows"))

    def _prepared(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._prepare(batch_df)


class UpsertTable(BatchTable):
    """A sink that upserts the updates of a streaming aggregation, keeping the latest row per key.

    Reads exclude keys whose latest row does not satisfy the SQL predicate ``present``.
    """

    def __init__(
        self,
        updates: DataFrame,
        folder: str,
        keys: Sequence[str],
        present: str = "true",
    ) -> None:
        super().__init__(updates, folder, merge=self._latest)
        self._keys, self._present = keys, present

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).filter(self._present).drop("_batch_no")

    def _prepared(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("_batch_no", F.lit(batch_id).cast("bigint"))

    def _latest(self, df: DataFrame) -> DataFrame:
        row_num = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self._keys))} ORDER BY _batch_no DESC)"
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
