"""Write pages as WARC archives, and read archives in byte-range splits so that large files are read in parallel.

Each record is a separate gzip member, as ISO 28500 recommends. Tasks access the files through PyArrow's file
systems, because Spark's built-in data sources can neither write raw bytes nor read from an offset.
"""

from __future__ import annotations

import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabletwin.runtime import broadcast_if_small
from tabletwin.sources import files

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
INFLATE_BYTES = 16 << 10
BATCH_BYTES = 8 << 20
MAX_BROADCAST_ORIGINALS = 200_000

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
MAX_STORED_BLOCK_BYTES = 65_535
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]{1,18})", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "warc_header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block as a binary column, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page_id_column: str) -> Column:
    """Build a name-based UUID, so that a revisit record can derive its response's ID without a lookup."""
    digest = F.md5(F.concat_ws(":", page_id_column, "digest"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, fetched_at: datetime
) -> DataFrame:
    """Serialize each page as a WARC record in the binary column ``record``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns(
        {"size": F.length("payload"), "digest": F.sha1("payload")}
    )
    originals = (
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    pages = pages.join(
        broadcast_if_small(originals, MAX_BROADCAST_ORIGINALS),
        ["digest", "size"],
        "left",
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT original <=> page_id")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, b"").otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return pages.select(
        F.concat(
            _build_header("WARC/1.1", warc_fields), http_header, body, F.lit(BLANK_LINE)
        ).alias("record")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
    compression_level: int = 1,
) -> int:
    """Write one record per page to a new ``folder``, one archive per task, and return the record count.

    The payload is the UTF-8 encoded ``html``, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: all rows with the largest page ID become response records, and the rest become revisit records.
    Null IDs sort lowest. A null ID or URL is omitted from the header, and line breaks in URLs are percent-encoded.
    Each archive is written atomically, and a retried task overwrites its own output. Pages are never truncated,
    an empty DataFrame produces a folder with no archives, and extra columns are ignored.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    folder_uri = files.to_arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = FileSystem.from_uri(folder_uri)
        temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    stream.write(
                        zlib.compress(
                            record.as_buffer(), compression_level, GZIP_FORMAT
                        )
                    )
                record_count += batch.num_rows
        fs.move(
            temp_path,
            posixpath.join(root, f"pages-{TaskContext.get().partitionId():06}.warc.gz"),
        )
        yield pa.record_batch({"written": [record_count]})

    records = _build_records(pages, min_revisit_bytes, fetched_at or datetime.now(UTC))
    return (
        records.mapInArrow(write_partition, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


class _GzipMember(NamedTuple):
    """A byte range of an archive and its decoded record. The headers and payload are None if it is corrupt."""

    offset: int
    stored_bytes: int
    warc_header: str | None = None
    http_header: str | None = None
    payload: bytes | None = None


class _ArchiveReader:
    """Finds and decodes the gzip members of an open file, buffering one window at a time."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, self._size = source, source.size()
        self._window_start, self._window = 0, b""

    def members_owned(self, start: int, end: int) -> Iterator[_GzipMember]:
        """Yield members from the split's first boundary to the first boundary past it, where the next task starts."""
        offset = (
            next(filter(self._is_boundary, self._magic_between(start, end)), self._size)
            if start
            else 0
        )
        while offset < self._size and (offset < end or not self._is_boundary(offset)):
            member = self._member_at(offset)
            if member is None:
                next_offset = next(
                    filter(
                        self._member_at, self._magic_between(offset + 1, self._size)
                    ),
                    self._size,
                )
                member = _GzipMember(offset, next_offset - offset)
            yield member
            offset += member.stored_bytes

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self._window_start or min(
            offset + length, self._size
        ) > self._window_start + len(self._window):
            self._window = self._source.read_at(
                min(READ_BYTES, self._size - offset), offset
            )
            self._window_start = offset
        return self._window[
            offset - self._window_start : offset - self._window_start + length
        ]

    def _magic_between(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, min(end, self._size), INFLATE_BYTES):
            chunk = self._read(
                offset, min(INFLATE_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Check whether consecutive valid members run from ``offset`` to EOF or past the length of one stored block.

        An archive nested in a payload can appear verbatim in an uncompressed deflate block, but never for that long.
        """
        required_end = min(self._size, offset + MAX_STORED_BLOCK_BYTES + 1)
        while offset < required_end and (member := self._member_at(offset)):
            offset += member.stored_bytes
        return offset >= required_end

    def _member_at(self, offset: int) -> _GzipMember | None:
        """Decode the member at ``offset``. Return None unless it is one record with a correct checksum and length."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        record = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, INFLATE_BYTES)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not VERSION_PREFIX.startswith(
                record[: len(VERSION_PREFIX)]
            ):
                return None
            position += len(chunk)
        warc_header, _, body = bytes(record).partition(BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(warc_header)
        if (
            not length_match
            or len(body) < int(length_match[1])
            or body[int(length_match[1]) :].strip()
        ):
            return None
        http_header = b""
        payload = body[: int(length_match[1])]
        if _HTTP_CONTENT_TYPE.search(warc_header):
            http_header, _, payload = payload.partition(BLANK_LINE)
        stored_bytes = position - len(decompressor.unused_data) - offset
        return _GzipMember(
            offset,
            stored_bytes,
            warc_header.decode(errors="replace"),
            http_header.decode("latin-1"),
            payload,
        )


def _extract_header_field(header_column: str, field_name: str) -> Column:
    return F.get(
        F.regexp_extract_all(
            header_column, F.lit(rf"(?i)\r\n{field_name}:[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder``, one row per record. The result is independent of ``split_bytes``.

    Each task scans its byte range for the gzip magic number, validates each candidate by decoding it, and reads the
    records that start inside the range, even if they end beyond it. A corrupt section produces one row whose
    ``record_type`` is ``damaged``, and reading resumes at the next valid record. An empty folder produces no rows.
    """
    folder_uri = files.to_arrow_uri(spark, folder)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), rows, buffered_bytes = FileSystem.from_uri(folder_uri), [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with fs.open_input_file(posixpath.join(root, split["file"])) as source:
                for member in _ArchiveReader(source).members_owned(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append((split["file"], *member))
                    buffered_bytes += len(member.warc_header or "") + len(
                        member.payload or b""
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(files.without_globbing(folder))
    )
    splits = archives.where("length > 0").selectExpr(
        "substring_index(path, '/', -1) AS file",
        f"explode(sequence(0L, length - 1, {int(split_bytes)}L)) AS start",
    )
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // SPLIT_BYTES
    )
    records = splits.repartitionByRange(num_partitions, "file", "start").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.select(
        "file",
        "offset",
        "stored_bytes",
        F.when(F.isnull("warc_header"), "damaged")
        .otherwise(_extract_header_field("warc_header", "WARC-Type"))
        .alias("record_type"),
        _extract_header_field("warc_header", "WARC-Record-ID").alias("record_id"),
        _extract_header_field("warc_header", "WARC-Target-URI").alias("url"),
        _extract_header_field("warc_header", "WARC-Payload-Digest").alias(
            "stated_digest"
        ),
        _extract_header_field("http_header", "Content-Length")
        .try_cast("long")
        .alias("stated_bytes"),
        _extract_header_field("warc_header", "WARC-Refers-To").alias(
            "refers_to_record"
        ),
        _extract_header_field("warc_header", "Page-ID")
        .try_cast("long")
        .alias("page_id"),
        _extract_header_field("warc_header", "Refers-To-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
        "warc_header",
        "http_header",
        "payload",
    )
