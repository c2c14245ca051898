"""CSV staging and export, compared with Python's csv module."""

import csv
import datetime as dt
import decimal
import io
import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from tabletwin.jobs import ingest, streams
from tabletwin.runtime import create_local_df
from tabletwin.sources.csv_export import (
    export_tables,
    read_csv_folder,
    read_exported_table,
)
from tabletwin.sources.csv_ingest import StagingArea
from tabletwin.sources.csv_records import read_records
from tabletwin.sources.landing import land_files
from tests.awkward import DST_GAP_TIMESTAMP, EDGE_CASE_STRINGS
from tests.support import assert_same_rows, physical_plan, read_pandas_table, tuples


def parse(text):
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def read_landed_files(data_dir, predicate=lambda file: True):
    """Map each table to (file_id, records) pairs for its files that have a header."""
    tables = {}
    for file in (
        read_pandas_table(data_dir, "csv_files").sort_values("file_id").itertuples()
    ):
        if (
            file.file_name.endswith(".csv")
            and "/" not in file.file_name
            and predicate(file)
            and parse(file.content)
        ):
            tables.setdefault(file.file_name[:-4], []).append(
                (file.file_id, parse(file.content))
            )
    return tables


def split_header_and_rows(files):
    header = files[0][1][0]
    rows = [
        record
        for _, records in files
        for record in records[1:]
        if len(record) <= len(header)
    ]
    return header, [row + [""] * (len(header) - len(row)) for row in rows]


def parse_timestamp(text, pattern):
    try:
        return (
            dt.datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def value_type(text):
    number_match = re.fullmatch(
        r"(-?(?:0|[1-9]\d*))(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII
    )
    if number_match and -(2**63) <= int(number_match[1]) < 2**63:
        return "bigint" if number_match[1] == text else "double"
    if text.lower() in ("true", "false"):
        return "boolean"
    if parse_timestamp(text, r"\d{4}-\d\d-\d\d"):
        return "date"
    return (
        "timestamp"
        if parse_timestamp(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?")
        else "string"
    )


def reference_column_type(values):
    dtypes = {value_type(value) for value in values if value}
    return (
        "double"
        if dtypes == {"bigint", "double"}
        else dtypes.pop() if len(dtypes) == 1 else "string"
    )


def declared(text, dtype):
    """Cast text to the declared type, raising ValueError if it is invalid for that type."""
    if not text or dtype == "string":
        return text or None
    if (
        dtype == "bigint"
        and re.fullmatch(r"-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if dtype == "double" and re.fullmatch(
        r"-?\d+(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII
    ):
        return float(text)
    if dtype == "date" and (parsed_date := parse_timestamp(text, r"\d{4}-\d\d-\d\d")):
        return parsed_date.date()
    if dtype == "timestamp_ntz" and (
        ts := parse_timestamp(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?")
    ):
        return ts
    raise ValueError(text)


def accepted_rows(files, ddl):
    dtypes = [column.split()[1] for column in ddl.split(",")]
    rows = []
    for file_id, records in files:
        for record in records[1:]:
            try:
                padded = zip(
                    record + [""] * (len(dtypes) - len(record)), dtypes, strict=True
                )
                rows.append(
                    (file_id, *(declared(text, dtype) for text, dtype in padded))
                )
            except ValueError:
                continue
    return rows


def test_raw_records_are_preserved(spark, any_data_dir):
    status = {-1: "short", 0: "ok", 1: "long"}
    expected = [
        (
            file_id,
            n,
            table,
            record,
            status[(len(record) > len(records[0])) - (len(record) < len(records[0]))],
        )
        for table, files in read_landed_files(any_data_dir).items()
        for file_id, records in files
        for n, record in enumerate(records[1:], start=1)
    ]
    assert_same_rows(ingest.read_csv_keep_blanks(spark, any_data_dir), expected)


def test_ingest_reports_column_types_and_counts(spark, any_data_dir):
    expected = []
    for table, files in read_landed_files(any_data_dir).items():
        header, rows = split_header_and_rows(files)
        for n, name in enumerate(header):
            values = [row[n] for row in rows]
            expected.append(
                (
                    table,
                    n + 1,
                    name,
                    len(rows),
                    values.count(""),
                    reference_column_type(values),
                )
            )
    assert_same_rows(ingest.ingest_csv_folder(spark, any_data_dir), expected)


def test_type_inference_counts_values_per_type(spark, any_data_dir):
    expected = []
    for table, files in read_landed_files(any_data_dir).items():
        for n, values in enumerate(zip(*split_header_and_rows(files)[1]), start=1):
            for dtype, count in Counter(
                value_type(value) for value in values if value
            ).items():
                example = min(
                    value for value in values if value and value_type(value) == dtype
                )
                expected.append(
                    (table, n, dtype, count, example, reference_column_type(values))
                )
    assert_same_rows(ingest.infer_column_types(spark, any_data_dir), expected)


def test_reingest_overwrites_only_tables_in_new_batch(spark, any_data_dir):
    first, second = (
        {
            t: len(split_header_and_rows(files)[1])
            for t, files in read_landed_files(any_data_dir, predicate).items()
        }
        for predicate in (
            lambda file: file.arrived_at.year < 2025,
            lambda file: file.arrived_at.year >= 2025,
        )
    )
    expected = [
        (table, first.get(table), row_count, table in second)
        for table, row_count in (first | second).items()
    ]
    assert_same_rows(ingest.reingest_replace_tables(spark, any_data_dir), expected)


def test_declared_schema_accepts_or_quarantines_every_record(
    spark, any_data_dir, tmp_path
):
    files = read_landed_files(any_data_dir).get("items", [])
    expected = accepted_rows(files, ingest.ITEM_COLUMNS)
    assert_same_rows(
        ingest.read_csv_declared_schema(spark, any_data_dir, str(tmp_path)), expected
    )
    rejected_count = StagingArea(spark, str(tmp_path)).quarantine().count()
    assert len(expected) + rejected_count == sum(
        len(records) - 1 for _, records in files
    )


def test_quarantine_lists_every_rejected_record(spark, any_data_dir):
    def is_valid(table, files, record):
        if table == "items":
            return accepted_rows([(0, [[], record])], ingest.ITEM_COLUMNS)
        return len(record) <= len(files[0][1][0])

    expected = [
        (table, file_id, n, record)
        for table, files in read_landed_files(any_data_dir).items()
        for file_id, records in files
        for n, record in enumerate(records[1:], start=1)
        if not is_valid(table, files, record)
    ]
    assert_same_rows(
        ingest.quarantined_records(spark, any_data_dir).dropna().drop("reason"),
        expected,
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 64], ids=["whole", "split"])
def test_streamed_files_are_staged_exactly_once(
    spark, any_data_dir, configure, whole_file_bytes
):
    configure({"spark.tabletwin.csv.wholeFileBytes": whole_file_bytes})
    expected = accepted_rows(
        read_landed_files(any_data_dir).get("matches", []), streams.MATCH_COLUMNS
    )
    assert_same_rows(streams.stream_ingest_csv(spark, any_data_dir), expected)


def generate_fuzzed_csv(seed, num_records):
    """Generate random CSV text with many quotes, delimiters and line breaks."""
    rng, buffer = random.Random(seed), io.StringIO()
    buffer.write(rng.choice(["", "\ufeff"]))
    for _ in range(num_records):
        fields = [
            "".join(rng.choices('ab"",,\n\r \\é🌙', k=rng.choice([0, 1, 3, 40])))
            for _ in range(4)
        ]
        options = {
            "lineterminator": rng.choice(["\n", "\r\n"]),
            "quoting": rng.choice([0, 1]),
        }
        csv.writer(buffer, **options).writerows(
            [fields[: rng.randint(1, 4)], *[[]] * rng.choice([0, 0, 2])]
        )
    return buffer.getvalue() + rng.choice(["", "last"])


@pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 1_000, 0], ids=["whole", "mixed", "split"]
)
def test_whole_file_and_split_reads_match(spark, configure, tmp_path, whole_file_bytes):
    configure(
        {
            "spark.tabletwin.csv.wholeFileBytes": whole_file_bytes,
            "spark.sql.files.maxPartitionBytes": 211,
        }
    )
    texts = [
        generate_fuzzed_csv(seed, num_records)
        for seed, num_records in enumerate([0, 3, 10, 150, 151])
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    expected = [
        (file_id, n, record)
        for file_id, text in enumerate(texts)
        for n, record in enumerate(parse(text))
    ]
    assert_same_rows(
        read_records(spark, str(tmp_path)).select("file_id", "record_no", "fields"),
        expected,
    )


def parse_records_with_recovery(text):
    """Parse CSV text into (fields, is_valid) pairs, recovering from malformed lines.

    Each record is the shortest sequence of lines that parses in strict mode. A line that does not start a valid
    record is returned on its own as a malformed record.
    """
    lines, records = text.split("\n"), []
    while lines:
        reader = csv.reader((line + "\n" for line in lines), strict=True)
        try:
            fields, lines_consumed, is_valid = next(reader), reader.line_num, True
        except csv.Error:
            fields, lines_consumed, is_valid = lines[:1], 1, False
        records += [(fields, is_valid)] if fields else []
        del lines[:lines_consumed]
    return records


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "split"])
def test_unbalanced_quote_corrupts_at_most_one_record(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {
            "spark.tabletwin.csv.wholeFileBytes": whole_file_bytes,
            "spark.sql.files.maxPartitionBytes": 97,
        }
    )
    rng, filler = random.Random(1), "a,b\n" * 100
    # These inputs are intentionally malformed.
    texts = [
        f'h\n1,5" disk\n{filler}2,"never closed\n{filler}3,"fine"\n4,"open\n{filler}',
        f'h\n"{filler}"\n{filler}',
    ]
    texts += [
        "".join(rng.choices('"a,\n', [quote_weight, 2, 2, 3], k=2_500))
        for quote_weight in (0.3, 3)
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_text(text)
    expected = [
        (file_id, n, *record)
        for file_id, text in enumerate(texts)
        for n, record in enumerate(parse_records_with_recovery(text))
    ]
    assert_same_rows(read_records(spark, str(tmp_path)).drop("file"), expected)
    assert Counter(
        is_valid for _, is_valid in parse_records_with_recovery(texts[0])
    ) == {True: 303, False: 2}


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "split"])
def test_files_spark_treats_as_hidden_are_staged(
    spark, configure, tmp_path, whole_file_bytes
):
    configure({"spark.tabletwin.csv.wholeFileBytes": whole_file_bytes})
    names = ["_audit", ".hidden é [1]"]
    (tmp_path / "in").mkdir()
    for name in names:
        (tmp_path / f"in/{name}.csv").write_text('size\n5" disk\n1,2\n')
    staging = StagingArea(spark, str(tmp_path / "staging"))
    assert staging.ingest(str(tmp_path / "in")) == dict.fromkeys(names, 1)
    assert tuples(staging.tables()["_audit"]) == [('5" disk',)]
    assert ((tmp_path / "in/_audit.csv").as_uri(),) in tuples(
        staging.quarantine().select("file")
    )


def test_small_file_with_long_fields_parses_without_shuffle_or_stack_overflow(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text('a\n"' + 'x""\n' * 200_000 + '",' + "y," * 50_000)
    records = read_records(spark, str(tmp_path))
    assert "Exchange" not in physical_plan(records)
    assert tuples(
        records.where("record_no = 1").selectExpr("length(fields[0])", "size(fields)")
    ) == [(600_000, 50_002)]


def test_ingest_preserves_leading_zeros_and_quarantines_malformed_records(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/t.csv").write_text(
        'code,n,flag,note\n01,1,Y,""\n02,,,NA\n03\n04,4,Y,a,b\n05,5,Y,"5" by 3"\n'
    )
    staging = StagingArea(spark, str(tmp_path / "staging"))
    assert staging.ingest(str(tmp_path / "in")) == {"t": 3}
    assert_same_rows(
        staging.tables()["t"],
        [("01", 1, "Y", None), ("02", None, None, "NA"), ("03", None, None, None)],
    )
    assert_same_rows(
        staging.quarantine().select("record_no", "reason"),
        [(4, "too many fields"), (5, "broken quoting")],
    )

    staging.ingest(str(tmp_path / "in"), blanks_as_null=False)
    assert_same_rows(
        staging.tables()["t"],
        [("01", 1, "Y", ""), ("02", None, "", "NA"), ("03", None, None, None)],
    )
    assert len(staging.store.unused_folders()) == 1
    assert staging.quarantine().count() == 2


def test_new_batch_replaces_schema_and_sets_current_tables(spark, tmp_path):
    for path, text in {
        "a/t.csv": "x,y\n1,2\n",
        "a/u.csv": "k\n1\n",
        "b/t.csv": "z\nw\nv\n",
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
    for batch in "abb":
        StagingArea(spark, str(tmp_path / "staging")).ingest(str(tmp_path / batch))
    staging = StagingArea(spark, str(tmp_path / "staging"))
    assert {table: df.columns for table, df in staging.tables().items()} == {"t": ["z"]}
    assert staging.row_counts() == {"t": 2, "u": 1}


def test_land_files_prevents_path_traversal(spark, tmp_path):
    rows = [(1, "../up.csv", "a"), (2, "/root.csv", "b"), (3, "t.csv", "c\r")]
    files_df = create_local_df(
        spark, rows, "file_id bigint, file_name string, content string"
    )
    assert land_files(files_df, str(tmp_path / "landing zone")) == 3
    assert [path.name for path in tmp_path.iterdir()] == ["landing zone"]
    assert (tmp_path / "landing zone/t.csv/3.csv").read_bytes() == b"c\r"


def test_export_round_trips_all_types(spark, tmp_path):
    dst_overlap = dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.UTC)
    other_values = (
        -(2**63),
        True,
        dt.date(1, 1, 1),
        DST_GAP_TIMESTAMP,
        dst_overlap,
        decimal.Decimal("0.0000000100"),
    )
    doubles = [0.1 + 0.2, 5e-324, 1e300, math.inf, -0.0]
    rows = [
        (text, doubles[n % len(doubles)], *other_values)
        for n, text in enumerate([*EDGE_CASE_STRINGS[1:], "#x", '"', "\0", None])
    ]
    ddl = "`a.b` string, `c,d` double, n bigint, b boolean, d date, t timestamp_ntz, z timestamp, m decimal(20,10)"
    tables = {
        "wide": create_local_df(spark, rows, ddl),
        "none": create_local_df(spark, [], ddl),
    }
    tables["lone"] = create_local_df(
        spark, [("a",), (None,), (" ",), ("only",)], "only string"
    )
    export_tables(tables, str(tmp_path))
    for table, df in read_csv_folder(spark, str(tmp_path)).items():
        assert df.dtypes == tables[table].dtypes
        assert_same_rows(df, tuples(tables[table]))
        parts = [
            parse(part.read_bytes().decode())
            for part in (tmp_path / f"{table}.csv").glob("*.csv")
        ]
        assert parts and all(records[0] == df.columns for records in parts)
        assert sorted(r[0] for records in parts for r in records[1:]) == sorted(
            r[0] or "" for r in tuples(df)
        )


def test_export_overwrite_requires_force_and_keeps_backup(spark, tmp_path):
    export_tables({"b": spark.range(1)}, str(tmp_path))
    with pytest.raises(FileExistsError, match="b.csv"):
        export_tables({"a": spark.range(2), "b": spark.range(2)}, str(tmp_path))
    assert not (tmp_path / "a.csv").exists()

    with pytest.raises(Exception, match="halfway"):
        export_tables(
            {"b": spark.range(2).selectExpr("string(raise_error('halfway')) AS x")},
            str(tmp_path),
            force=True,
        )
    assert read_exported_table(spark, str(tmp_path / "b.csv")).count() == 1

    paths = export_tables({"b": spark.range(3)}, str(tmp_path), force=True)
    assert read_exported_table(spark, paths["b"]).count() == 3
    assert len(list(Path(f"{tmp_path}.replaced").glob("*/b.csv"))) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["b.csv"]
