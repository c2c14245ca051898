"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def without_globbing(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including scheme and authority."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a PyArrow file system URI, for tasks that read or write raw bytes."""
    return re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path))


def resolve_readable_path(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Return the path and reader options that Spark needs to read ``path``.

    Spark skips files whose names start with ``_`` or ``.``, so these are mounted under another name using
    ViewFs. Nothing is copied or renamed.
    """
    fs, hadoop_path = _open(spark, path)
    if (
        not hadoop_path.getName().startswith(("_", "."))
        or fs.getFileStatus(hadoop_path).isDirectory()
    ):
        return path, {}
    target = qualify_path(spark, path)
    mount_table = f"view{hashlib.sha256(target.encode()).hexdigest()[:32]}"
    return f"viewfs://{mount_table}/file", {
        f"fs.viewfs.mounttable.{mount_table}.link./file": target
    }


def sibling_path(spark: SparkSession, folder: str, suffix: str) -> str:
    """Return the sibling path formed by appending ``suffix`` to the name of ``folder``."""
    fs, hadoop_path = _open(spark, folder)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + suffix


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder`` (non-recursive)."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in ``folder`` that matches the glob ``pattern``, or None."""
    fs, glob_path = _open(spark, join(without_globbing(folder), pattern))
    matches = fs.globStatus(glob_path)
    return (
        join(folder, matches[len(matches) - 1].getPath().getName()) if matches else None
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _open(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _open(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, source_path = _open(spark, source)
    _, target_path = _open(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def concatenate(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate ``parts`` into the new file ``target``. The data is streamed through the driver."""
    target_fs, target_path = _open(spark, target)
    with closing(target_fs.create(target_path, False)) as output_stream:
        for source_fs, source_path in (_open(spark, part) for part in parts):
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _open(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    # Skip checksum verification for local files: manual edits leave their .crc sidecar files stale.
    if fs.getUri().getScheme() == "file":
        fs = getattr(spark._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
        fs.initialize(fs.getUri(), spark._jsc.hadoopConfiguration())
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
