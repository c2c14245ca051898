"""Spark runtime utilities: shared scratch storage, checkpointing, partition sizing and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import get_type_family
from tabletwin.sources import files

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 1_000_000
MIN_TASK_BYTES = 128 << 10
MIN_FILE_SPLIT_BYTES = 4 << 20

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()


def _scratch_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``, removed when the application ends."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    cache_key = (context.applicationId, checkpoint_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            base = checkpoint_dir or context.getCheckpointDir()
            if not base:
                if context.master.split("[")[0] != "local":
                    raise RuntimeError(
                        "Set spark.checkpoint.dir to a folder that all executors share."
                    )
                base = f"file://{tempfile.gettempdir()}"
            root = files.join(base, f"tabletwin-{uuid.uuid4().hex}")
            files.make_temp_folder(spark, root)
            if context.getCheckpointDir() is None:
                context.setCheckpointDir(files.join(root, "checkpoints"))
            _scratch_roots[cache_key] = root
        return _scratch_roots[cache_key]


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that all executors can access for the lifetime of the application."""
    return files.join(_scratch_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed only once and survives executor loss."""
    _scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_by_column(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet: slower to write than :func:`materialize`, but allows column pruning."""
    folder = scratch_dir(df.sparkSession, "table")
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(
        files.without_globbing(folder)
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it has at most ``max_rows`` rows, else a sort-merge join."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count for ``num_rows`` generated rows that keeps the cores busy and each task small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(num_rows / MAX_TASK_ROWS))


def range_df(spark: SparkSession, num_rows: int, column: str) -> DataFrame:
    """Return a DataFrame with the integers 0 to ``num_rows - 1`` in ``column``."""
    return spark.range(
        num_rows, numPartitions=estimate_num_partitions(spark, num_rows)
    ).toDF(column)


def input_bytes(df: DataFrame) -> int:
    """Return the input size of ``df`` without running a job. Non-file sources use the optimizer's estimate."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, to parallelize expensive per-row work.

    Large inputs and those with many files already have enough tasks and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(df)
    num_partitions = min(cores, size // MIN_TASK_BYTES)
    if size >= cores * MIN_FILE_SPLIT_BYTES or num_partitions < 2 * max(
        1, len(df.inputFiles())
    ):
        return df
    # Hash partitioning avoids the sort that round-robin partitioning needs to be deterministic.
    return df.repartition(
        num_partitions,
        F.xxhash64(
            *(
                quoted(field.name)
                for field in df.schema
                if get_type_family(field.dataType)
            )
        ),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def for_each(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for each key, typically a table name or link, and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the configuration of ``spark``, for work that must not modify the original."""
    session = spark.newSession()
    # Unlike ``conf.set``, constructor options can also copy core settings such as the checkpoint directory.
    overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    return SparkSession(spark.sparkContext, session._jsparkSession, overrides)


def get_session(tables: dict[Any, DataFrame]) -> SparkSession:
    """Return the session that a dataset's tables belong to."""
    if not tables:
        raise ValueError("The data set has no tables.")
    return next(iter(tables.values())).sparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from metadata-sized ``rows`` as a local relation, which needs no Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def attach_labels(
    metrics_df: DataFrame, labels: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Replace the ``subject`` column, an index into ``labels``, with the label's columns.

    Jobs shuffle a small integer instead of table and column names and join the names back at the end.
    ``metrics_df`` has a fixed number of rows per subject; a subject without any gets one row of nulls.
    """
    indexed_labels = [(subject, *label) for subject, label in enumerate(labels)]
    labels_df = create_local_df(
        metrics_df.sparkSession, indexed_labels, f"subject int, {schema}"
    )
    return labels_df.join(F.broadcast(metrics_df), "subject", "left").drop("subject")
