"""Tests for recovering from unclosed quotes during CSV ingestion. The malformed files are synthetic test data."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import StructType

from tabletwin.sources import csv_records
from tabletwin.sources.csv_ingest import StagingArea
from tests.support import assert_same_rows, tuples

SCHEMA = "id string, quantity bigint, note string, day date"


def to_csv_line(*values):
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",\r\n') else field
        for field in fields
    )


def staged(spark, base_dir, lines, declared=True, line_end="\n", **options):
    (base_dir / "in").mkdir()
    (base_dir / "in" / "t.csv").write_bytes(
        line_end.join(["id,quantity,note,day", *lines, ""]).encode()
    )
    staging = StagingArea(spark, str(base_dir / "staging"))
    staging.ingest(
        str(base_dir / "in"),
        {"t": StructType.fromDDL(SCHEMA)} if declared else None,
        **options,
    )
    return staging


def make_lines_with_two_stray_quotes():
    lines = [f"T{n},{n},plain,2024-01-01" for n in range(10_000)]
    lines[10], lines[9_000] = 'T10,10,"disk,2024-01-01', 'T9000,9000,disk 5",2024-01-01'
    return lines


@pytest.mark.parametrize(
    ("declared", "split_bytes"), [(True, 1 << 30), (False, 30_011)]
)
def test_two_stray_quotes_quarantine_only_one_record(
    spark, tmp_path, configure, declared, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.tabletwin.csv.wholeFileBytes": split_bytes,
        }
    )
    staging = staged(
        spark,
        tmp_path,
        make_lines_with_two_stray_quotes(),
        declared,
        recover_quotes=True,
    )
    valid_df = staging.tables()["t"]
    assert (
        valid_df.count() == 9_999
        and valid_df.schema.simpleString() == StructType.fromDDL(SCHEMA).simpleString()
    )
    assert tuples(valid_df.filter("note != 'plain'")) == [
        ("T9000", 9_000, 'disk 5"', dt.date(2024, 1, 1))
    ]
    quarantined_df = staging.quarantine().selectExpr(
        "right(file, 5)", "record_no", "fields", "reason"
    )
    assert tuples(quarantined_df) == [
        ("t.csv", 11, ['T10,10,"disk,2024-01-01'], "broken quoting")
    ]


def test_record_size_limit_applies_without_quote_recovery(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 30_011,
            "spark.tabletwin.csv.wholeFileBytes": 0,
        }
    )
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100_000)
    assert staged(spark, tmp_path, make_lines_with_two_stray_quotes()).row_counts() == {
        "t": 9_999
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_multiline_fields_next_to_malformed_records(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": 2_003})
    notes = [
        "a\nb",
        "\nstarts",
        "ends\n",
        ",\ncomma",
        ",",
        '"\n"',
        'x,"y"\r\n\n,z',
        "a,b\nc,d,e,f\ng",
        "plain",
        None,
    ]
    rng = random.Random(1)
    lines = []
    valid_rows = []
    malformed_lines = []
    for n in range(900):
        row = (
            f"T{n}",
            rng.choice([n, None]),
            rng.choice(notes),
            dt.date(2024, 1, 1 + n % 28),
        )
        if rng.random() < 0.3:
            malformed_lines.append(f'T{n},17,"disk,{row[3]}')
            lines.append(malformed_lines[-1])
        else:
            valid_rows.append(row)
            lines.append(to_csv_line(*row))
    valid_rows.append(("long", 1, "line\n" * 2_000, None))
    malformed_lines.append('last,17,"disk,2024-01-01')
    staging = staged(
        spark,
        tmp_path,
        [*lines, to_csv_line(*valid_rows[-1]), malformed_lines[-1]],
        True,
        line_end,
        recover_quotes=True,
    )
    assert_same_rows(staging.tables()["t"], valid_rows)
    assert_same_rows(
        staging.quarantine().select("fields"), [([line],) for line in malformed_lines]
    )
