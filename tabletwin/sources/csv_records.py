"""Read raw CSV records, exactly as written, from files of any size.

Spark's CSV source can't distinguish a missing field from an empty one, rewrites line breaks inside quotes and
reads each multi-line file in a single task. Staging can't accept these limitations, so records are parsed from
Spark's text source with built-in expressions.

Quoting follows RFC 4180, with two rules for malformed files. A quote opens a field only at the start of the field,
and is a literal elsewhere. A record spans lines only if its quoting is valid; otherwise its first line is a separate
malformed record. One stray quote therefore affects one record, but two can validly enclose all records between them.

*Quote recovery* prevents this using the table's column count and types: a line that matches the full schema is a
record regardless of what precedes it, and a line ends a record only if its fields match the trailing columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabletwin.operators.skew import lookup
from tabletwin.runtime import (
    broadcast_if_small,
    for_each,
    materialize,
    materialize_by_column,
    create_local_df,
    union_all,
)
from tabletwin.sources import files
from tabletwin.sources.csv_types import pattern_for_type

WHOLE_FILE_BYTES_KEY = "spark.tabletwin.csv.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 << 20
MIN_TASK_BYTES = 256 << 10
MAX_TASK_BYTES = 16 << 20
MAX_BROADCAST_SPLITS = 200_000
# A quote not closed by a split within this many bytes is treated as stray, so no task buffers a whole file as a record.
MAX_RECORD_BYTES = 128 << 20

FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,\n]*+)'
VALID_RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
RECORD_PATTERN = rf"(?=[^\n])(?:{VALID_RECORD_PATTERN}\r?(?=\n|\z)|[^\n]++)"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
# The effect of a line on the current record when the line starts inside a quoted field.
CONTINUES, COMPLETES, BREAKS = range(3)
FILE_ID_EXPR = "try_cast(substring_index(substring_index(file, '/', -1), '.csv', 1) AS BIGINT) AS file_id"
RECORD_SCHEMA = "file string, file_id bigint, record_no bigint, fields array<string>, well_quoted boolean"


def list_csv_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each table in ``folder``: a ``<table>.csv`` file or folder of part files."""
    names = [name for name in files.list_names(spark, folder) if name.endswith(".csv")]
    return {name.removesuffix(".csv"): files.join(folder, name) for name in names}


def read_records(
    spark: SparkSession, path: str, recover_by: StructType | None = None
) -> DataFrame:
    """Read the records of one table into a DataFrame with ``RECORD_SCHEMA``.

    Record 0 of each file is its header. ``file_id`` is the part file's name, if numeric. Byte-order
    marks and empty lines are skipped. A record with malformed quoting is preserved as a single field.
    The table may have any name, but within a folder, files named like ``_SUCCESS`` or ``.draft`` are ignored.
    Pass the table's schema as ``recover_by`` so that an unclosed quote affects only its own line.
    """
    source, options = files.resolve_readable_path(spark, path)
    records_df = read_records_from_paths(
        spark, [source], files.total_bytes(spark, path), recover_by, **options
    )
    return (
        records_df.withColumn("file", F.lit(files.qualify_path(spark, path)))
        if options
        else records_df
    )


def read_records_from_paths(
    spark: SparkSession,
    paths: Sequence[str],
    size: int,
    recover_by: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read the records in ``paths``, which total ``size`` bytes.

    Small files are parsed whole. For large files, and whenever quote recovery is on, records are assembled from lines.
    """
    limit = (
        0
        if recover_by
        else int(spark.conf.get(WHOLE_FILE_BYTES_KEY, str(DEFAULT_WHOLE_FILE_BYTES)))
    )
    sources = list(map(files.without_globbing, paths))
    files_df = spark.read.options(**options).text(
        sources, wholetext=True, recursiveFileLookup=True
    )
    # Without coalescing, Spark would create a task, and therefore a staged file, for every few tiny input files.
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, 1 + size // MIN_TASK_BYTES),
        size // MAX_TASK_BYTES,
    )
    records_df = _parse_whole_files(
        files_df.filter(f"_metadata.file_size <= {limit}")
    ).coalesce(num_partitions)
    if size > limit:
        lines_df = spark.read.options(**options).text(
            sources, lineSep="\n", recursiveFileLookup=True
        )
        lines_df = lines_df.filter(f"_metadata.file_size > {limit}")
        if not lines_df.isEmpty():
            records_df = records_df.unionByName(_assemble_records(lines_df, recover_by))
    return _parse_fields(records_df)


def read_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every data record in a CSV folder, marked 'ok', 'short' or 'long' relative to its file's header."""
    paths = list_csv_tables(spark, folder)
    tables = for_each(
        spark,
        paths,
        lambda name: read_records(spark, paths[name]).withColumn(
            "table_name", F.lit(name)
        ),
    )
    records_df = materialize(
        union_all(
            [
                create_local_df(spark, [], f"{RECORD_SCHEMA}, table_name string"),
                *tables.values(),
            ]
        )
    )
    headers_df = records_df.filter("record_no = 0").selectExpr(
        "file", "size(fields) AS header_width"
    )
    status = "CASE sign(size(fields) - header_width) WHEN 0 THEN 'ok' WHEN 1 THEN 'long' ELSE 'short' END AS status"
    joined_df = lookup(records_df.filter("record_no > 0"), headers_df, "file")
    return joined_df.selectExpr(
        "file", "file_id", "record_no", "table_name", "fields", status
    )


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    content_expr = r"IF(startswith(value, '\ufeff'), substr(value, 2), value)"
    records_expr = rf"array_remove(regexp_extract_all({content_expr}, r'{RECORD_PATTERN}', 0), '\r')"
    contents_df = files_df.selectExpr(
        "_metadata.file_path AS file", "value"
    ).selectExpr("*", FILE_ID_EXPR)
    return contents_df.selectExpr(
        "file", "file_id", f"posexplode({records_expr}) AS (record_no, record)"
    )


def _line_outcome_expr(schema: StructType | None) -> str:
    """Build SQL for whether ``line`` continues, completes or breaks an open record, also using ``schema`` if given."""
    quoted_line = """'"' || line"""
    starts_new_record = "false"
    closing_pattern = VALID_RECORD_PATTERN
    if schema:
        patterns = list(map(_field_pattern, schema))
        string_indexes = [n for n, f in enumerate(schema) if _is_string_field(f)]
        # A quoted field that begins with commas would look like the end of a record with empty trailing fields.
        opening_patterns = [
            "".join(f"{x}," for x in patterns[:n]) + '",+'
            for n in string_indexes
            if not all(map(_is_string_field, schema[:n]))
        ]
        starts_new_record = rf"line RLIKE r'\A(?:{'|'.join([','.join(patterns), *opening_patterns])})\r?\z'"
        closing_pattern = (
            "|".join(",".join(patterns[n:]) for n in string_indexes) or "(?!)"
        )
    return rf"""
        CASE WHEN {starts_new_record} THEN {BREAKS}
             WHEN NOT contains(line, '"') OR {quoted_line} RLIKE r'{UNCLOSED_QUOTE_PATTERN}' THEN {CONTINUES}
             WHEN {quoted_line} RLIKE r'\A(?:{closing_pattern})\r?\z' THEN {COMPLETES}
             ELSE {BREAKS}
        END"""


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _field_pattern(field: StructField) -> str:
    if _is_string_field(field):
        return FIELD_PATTERN
    value_pattern = f"(?:{pattern_for_type(field.dataType)})?"
    return f'(?:"{value_pattern}"|{value_pattern})'


def _assemble_records(lines: DataFrame, recover_by: StructType | None) -> DataFrame:
    """Assemble records from lines, across file split boundaries.

    While scanning a split, it is unknown whether it starts inside a record and whether a record left open at its end
    is completed later, so a single scan numbers the lines for all four cases. Per-split aggregates then determine
    which case applies. Only the lines of multi-line records are shuffled.
    """
    opens_quote = F.col("line").contains('"') & F.col("line").rlike(
        UNCLOSED_QUOTE_PATTERN
    )
    cases = _number_lines_per_case(
        F.xxhash64("file", "split"),
        opens_quote,
        F.col("outcome"),
        F.col("line").isin("", "\r"),
    )
    numbered_df = materialize_by_column(
        lines.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line_no",
            "value AS line",
        )
        .withColumn("outcome", F.expr(_line_outcome_expr(recover_by)))
        .withColumn("cases", cases),
        compression="zstd",
    )
    resolved_df = numbered_df.join(
        broadcast_if_small(_resolve_split_states(numbered_df), MAX_BROADCAST_SPLITS),
        ["file", "split"],
    )
    resolved_df = resolved_df.selectExpr(
        "*",
        "records_before + cases[holds] DIV 4 - 1 AS record_no",
        "cases[holds] % 4 = 0 AS whole",
    )
    record_key = ["file", "file_id", "record_no"]
    single_line_df = resolved_df.filter(r"whole AND line NOT IN ('', '\r')").selectExpr(
        *record_key, "line AS record"
    )
    joined_lines = F.expr(
        r"array_join(sort_array(collect_list(struct(split, line_no, line))).line, '\n') AS record"
    )
    return single_line_df.unionByName(
        resolved_df.filter("NOT whole").groupBy(*record_key).agg(joined_lines)
    )


def _resolve_split_states(numbered_df: DataFrame) -> DataFrame:
    """Return each split's applicable boundary case (``holds``) and record offset (``records_before``).

    The state is whether a record is open. A split either ends in the same state regardless of its start state,
    preserves the start state, or inverts it (counted in ``flips``).
    """
    preceding_window = "OVER (PARTITION BY file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    lookahead_window = f"OVER (PARTITION BY file ORDER BY split RANGE BETWEEN 1 FOLLOWING AND {MAX_RECORD_BYTES} FOLLOWING)"
    file_window = "OVER (PARTITION BY file ORDER BY split)"
    next_outcome = f"coalesce(lead(first_outcome) {file_window}, first(first_outcome, true) {lookahead_window})"
    return (
        numbered_df.groupBy("file", "split")
        .agg(
            F.array(
                *(F.max_by(F.col("cases")[case], "line_no") for case in range(4))
            ).alias("ends"),
            F.expr(
                f"min_by(outcome, line_no) FILTER (WHERE outcome != {CONTINUES}) AS first_outcome"
            ),
        )
        .selectExpr("*", f"int({next_outcome} <=> {COMPLETES}) AS completed")
        .selectExpr(
            "*",
            "ends[completed] % 2 AS from_outside",
            "ends[2 + completed] % 2 AS from_inside",
        )
        .selectExpr(
            "*", f"count_if(from_outside > from_inside) {preceding_window} AS flips"
        )
        .selectExpr(
            "*",
            f"last(IF(from_outside = from_inside, from_inside + flips, NULL), true) {preceding_window} AS known",
        )
        .selectExpr(
            "*", "int((coalesce(known, 0) + flips) % 2 * 2 + completed) AS holds"
        )
        .withColumn(
            "records_before",
            F.expr(f"coalesce(sum(ends[holds] DIV 4) {preceding_window}, 0)"),
        )
        .selectExpr("file", "split", FILE_ID_EXPR, "holds", "records_before")
    )


def _number_lines_per_case(
    split_id: Column, opens_quote: Column, outcome: Column, is_blank: Column
) -> Column:
    """Apply :func:`_encode_line_states` per boundary case. Tasks read each split in order, so no shuffle is needed."""

    def iter_split_chunks(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            split_ids, *features = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            boundaries = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
            yield from zip(
                split_ids[[0, *boundaries]],
                np.split(np.array(features, np.int8), boundaries, axis=1),
            )

    def number_lines(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for _, chunks in groupby(iter_split_chunks(batches), key=lambda item: item[0]):
            features = [chunk for _, chunk in chunks]
            cases = np.stack(
                [
                    _encode_line_states(*np.hstack(features), *divmod(case, 2))
                    for case in range(4)
                ],
                axis=1,
            )
            for output_batch in np.array_split(cases, len(features)):
                yield pa.ListArray.from_arrays(
                    np.arange(0, output_batch.size + 1, 4), output_batch.ravel()
                )

    return F.arrow_udf(number_lines, "array<int>").asNondeterministic()(
        split_id, opens_quote, outcome, is_blank
    )


def _encode_line_states(
    opens_quote: np.ndarray,
    outcomes: np.ndarray,
    is_blank: np.ndarray,
    starts_inside: int,
    completed_later: int,
) -> np.ndarray:
    """Encode each line as 4 * records started so far, plus 2 if it starts inside a record, plus 1 if it ends in one.

    ``completed_later`` indicates whether the lines after the split would complete a record left open at its end.
    """
    line_indexes = np.arange(len(outcomes))
    terminator_indexes = np.flatnonzero(outcomes != CONTINUES)
    completions = np.append(
        outcomes[terminator_indexes] == COMPLETES, bool(completed_later)
    )
    from_outside = (opens_quote > 0) & completions[
        np.searchsorted(terminator_indexes, line_indexes, side="right")
    ]
    from_inside = outcomes == CONTINUES
    flips = np.cumsum(from_outside > from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, line_indexes, -1)
    )
    ends_inside = (
        np.where(
            last_reset < 0, starts_inside, from_inside[last_reset] + flips[last_reset]
        )
        + flips
    ) % 2
    is_inside = np.append(starts_inside, ends_inside[:-1])
    return (
        4 * np.cumsum((is_inside == 0) & (is_blank == 0)) + 2 * is_inside + ends_inside
    ).astype(np.int32)


def _parse_fields(records_df: DataFrame) -> DataFrame:
    unquote_expr = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields_expr = f"""
        CASE WHEN NOT contains(record, '"') THEN split(record, ',')
             WHEN NOT well_quoted THEN array(record)
             ELSE transform(regexp_extract_all(',' || record, r',({FIELD_PATTERN})', 1), field -> {unquote_expr})
        END"""
    well_quoted_expr = (
        rf"""NOT contains(record, '"') OR record RLIKE r'\A{VALID_RECORD_PATTERN}\z'"""
    )
    without_carriage_return = (
        r"IF(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return (
        records_df.withColumn("record", F.expr(without_carriage_return))
        .withColumn("well_quoted", F.expr(well_quoted_expr))
        .selectExpr(
            "file",
            "file_id",
            "CAST(record_no AS BIGINT) AS record_no",
            f"{fields_expr} AS fields",
            "well_quoted",
        )
    )
