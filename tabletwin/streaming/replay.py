"""Replay stored data as a stream, one increment (wave) at a time, for backfills and restart testing."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import epoch_micros
from tabletwin.runtime import input_bytes, clone_session
from tabletwin.sources import files
from tabletwin.sources.landing import land_files

NUM_WAVES = 3
FILES_PER_BATCH = 1_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MIN_STATE_PARTITION_BYTES = 512 << 10


class ReplaySource(Protocol):
    def release(self, wave: int) -> None:
        """Make the given wave's data available to the stream."""


class TableReplaySource:
    """Replays a table as a Parquet file ``stream``. Waves are hash-partitioned, so many rows arrive out of order."""

    def __init__(self, spark: SparkSession, df: DataFrame, folder: str) -> None:
        self._spark = spark
        self._held = files.join(folder, "held")
        self._arrived = files.join(folder, "arrived")
        wave = F.expr(
            f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), {NUM_WAVES})"
        )
        df.withColumn("replay_wave", wave).write.partitionBy("replay_wave").parquet(
            self._held
        )
        files.make_folder(self._spark, self._arrived)
        reader = self._spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        self.stream = reader.parquet(self._arrived, recursiveFileLookup=True)

    def release(self, wave: int) -> None:
        partition_path = files.join(self._held, f"replay_wave={wave}")
        if files.exists(self._spark, partition_path):
            files.move(
                self._spark, partition_path, files.join(self._arrived, f"wave-{wave}")
            )


class LandingReplaySource:
    """Replays a table of delivered files into ``folder``. Each wave covers an equal interval of ``arrived_at``."""

    def __init__(self, deliveries: DataFrame, folder: str) -> None:
        self._deliveries = deliveries
        self._folder = folder
        arrival_expr = epoch_micros(deliveries.schema["arrived_at"])
        min_ts, max_ts = deliveries.selectExpr(
            f"coalesce(min({arrival_expr}), 0)", f"coalesce(max({arrival_expr}), 0)"
        ).first()
        self._wave = (
            f"({arrival_expr} - ({min_ts})) DIV {(max_ts - min_ts) // NUM_WAVES + 1}"
        )

    def release(self, wave: int) -> None:
        land_files(self._deliveries.filter(f"{self._wave} = {wave}"), self._folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(writer: DataStreamWriter, *sources: ReplaySource) -> None:
    """Release and process the waves in order, restarting the query for each one."""
    for wave in range(NUM_WAVES):
        for source in sources:
            source.release(wave)
        run_available_now(writer)


def create_replay_session(*tables: DataFrame) -> SparkSession:
    """Create a separate session for replaying ``tables``, with the shuffle partition count scaled to their size.

    Spark doesn't coalesce state partitions, and each writes files in every micro-batch, so small tables use fewer.
    """
    spark = tables[0].sparkSession
    session = clone_session(spark)
    num_partitions = 1 + sum(map(input_bytes, tables)) // MIN_STATE_PARTITION_BYTES
    session.conf.set(
        SHUFFLE_PARTITIONS_KEY,
        min(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), num_partitions),
    )
    return session
