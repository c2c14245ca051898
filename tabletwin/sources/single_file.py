"""Write a table as a single file, for consumers that can't read a folder of part files."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tabletwin.runtime import scratch_dir
from tabletwin.sources import files


def write_lines(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Write an optional ``header`` and then the single string column of ``lines``, in order, to the new file ``path``.

    Executors first write part files. On a shared mount, one task per part then copies it to its offset in the output.
    HDFS and object stores allow only one writer per file, so there the parts are streamed through the driver.
    """
    spark = lines.sparkSession
    parts_folder = scratch_dir(lines.sparkSession, "parts")
    if files.exists(spark, path):
        raise FileExistsError(path)
    lines.write.text(parts_folder, compression="none", lineSep="\n")
    files.write_text(
        spark,
        files.join(parts_folder, "header"),
        "" if header is None else header + "\n",
    )
    names = (
        name
        for name in files.list_names(spark, parts_folder)
        if name.startswith(("header", "part-"))
    )
    sizes = {
        part: size
        for name in names
        if (size := files.total_bytes(spark, part := files.join(parts_folder, name)))
    }
    if not sizes:
        files.write_text(spark, path, "")
    elif files.qualify_path(spark, path).startswith("file:"):
        _copy_in_tasks(
            spark, list(sizes), list(accumulate(sizes.values(), initial=0)), path
        )
    else:
        files.concatenate(spark, list(sizes), path)


def _copy_in_tasks(
    spark: SparkSession, parts: Sequence[str], offsets: Sequence[int], path: str
) -> None:
    """Copy the parts into ``path`` in parallel. Task retries are idempotent: they rewrite the same byte range."""
    part_uris = [files.to_arrow_uri(spark, part) for part in parts]
    target_fs, target = FileSystem.from_uri(files.to_arrow_uri(spark, path))
    target_fs.create_dir(target.rpartition("/")[0])
    with open(target, "xb") as dst:
        dst.truncate(offsets[-1])

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index in batch["id"].to_pylist():
                source_fs, source = FileSystem.from_uri(part_uris[part_index])
                with source_fs.open_input_stream(source, compression=None) as src, open(
                    target, "r+b"
                ) as dst:
                    dst.seek(offsets[part_index])
                    shutil.copyfileobj(src, dst)
            yield batch

    spark.range(len(parts), numPartitions=len(parts)).mapInArrow(
        copy_parts, "id bigint"
    ).collect()
