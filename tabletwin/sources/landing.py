"""Extract a table of delivered files into a landing folder."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.sources import files

UNSAFE_NAMES = "_unsafe_names"


def _is_safe_file_name(file_name: str) -> bool:
    """Check that a name allows no path traversal out of the landing folder or into another table's folder."""
    return not {"", ".", ".."} & set(file_name.split("/")) and ".csv/" not in file_name


def land_files(deliveries: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``<folder>/<file_name>/<file_id>.csv`` and return the number of files.

    A large table arrives as many files with the same name, so each name becomes a folder of numbered part files.
    Executors write the content byte for byte. Each file is written atomically, even if a task is retried.
    """
    spark = deliveries.sparkSession
    files.make_folder(spark, folder)
    landing_uri = files.to_arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(landing_uri)
        for batch in batches:
            for file_id, file_name, content in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                target_folder = posixpath.join(
                    root, file_name if _is_safe_file_name(file_name) else UNSAFE_NAMES
                )
                temp_path = posixpath.join(target_folder, f".{uuid.uuid4().hex}")
                fs.create_dir(target_folder)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content)
                fs.move(temp_path, posixpath.join(target_folder, f"{file_id}.csv"))
            yield pa.record_batch({"landed": [batch.num_rows]})

    files_df = deliveries.select(
        "file_id", "file_name", F.col("content").cast("binary")
    )
    return (
        files_df.mapInArrow(write_files, "landed bigint")
        .agg(F.sum("landed"))
        .first()[0]
        or 0
    )
