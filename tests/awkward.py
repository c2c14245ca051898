"""Generate copies of the test tables with injected edge cases. All injected data, including strings, is synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UNMODIFIED_TABLES = {
    "region",
    "nation",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "csv_files",
    "mask_rules",
}
UNIQUE_KEY_TABLES = {
    "recon_exceptions",
    "job_scripts",
    "customer",
    "supplier",
    "part",
    "orders",
    "documents",
}
NON_NULL_COLUMNS = {"received_at", "logged_at", "severity", "script_path"}
SKEWED_COLUMNS = {
    "recon_items": "account_number",
    "copy_items": "exception_id",
    "recon_matches": "match_id",
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "a|b",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "cr\rlf\r\n",
    "Ünï ٤٢ 入金 🌙",
    "x" * 300,
]
EDGE_CASE_FLOATS = [float("nan"), float("inf"), float("-inf"), 0.0, -0.0]
# This local time doesn't exist in the test session's time zone.
DST_GAP_TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30, 0, 1)
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.float64(): EDGE_CASE_FLOATS,
    pa.timestamp("us"): [DST_GAP_TIMESTAMP],
}

EXTRA_FILES = [
    (
        "items.csv",
        "\ufeff\r\n\r\nheader\r\nA,,,007\r\nB,,,,,,,,,1e3\nC,,,,,,,,,-007,1.5e-3,NaN\nD,,,,,,,,,-007,01.50\n",
    ),
    (
        "matches.csv",
        'h\n"",""\n \n"a\r\nb","c""d",x,2024-02-30\nm,i,t,2024-02-29\nm,i,t,,\n""\n',
    ),
    (
        "odd names [1].csv",
        'id,a.b,`tick`,Id,\n1,TRUE,9223372036854775808,-0,"x"\n2,false,1,1.5e300\n3,,2,2,,\n',
    ),
    ("blank.csv", "\n\r\n"),
    ("lone.csv", 'only\n""\n2024-03-10 02:30:00.123456789\n'),
    ("../escape.csv", "a\n1\n"),
    ("lone.csv/nested.csv", "a\n1\n"),
    ("_é=b:c%20#.csv", "a\n1\n"),
]
EXTRA_MESSAGES = [
    "item_id=\u00a0\n7,client= =x card.no=1 cardxno=2",
    "account_number=item_id = 5 my_client=client=9",
    "item_id=,item_id=\u2003",
    "TXN-0000000001 TXN-0000000001,TXN-0000000001x",
]
EXTRA_SCRIPTS = [
    "\u2003from\u00a0urllib.parse import x\u0085\rimport google.generativeai.types\r\nimport google.generativeai",
    "import os, socket\nimportsocket\n# http:// https:// http://\t \n\nimport socket.",
]


def write_edge_case_tables(source: str, target: Path) -> None:
    for path in sorted(Path(source).glob("*.parquet")):
        table = pq.read_table(path)
        rows = table.to_pylist() + _extra_rows(path.stem)
        if path.stem not in UNMODIFIED_TABLES:
            rows = _inject_edge_cases(path.stem, table.schema, rows)
        pq.write_table(pa.Table.from_pylist(rows, table.schema), target / path.name)


def write_empty_tables(source: str, target: Path) -> None:
    for path in Path(source).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), target / path.name)


def _extra_rows(table: str) -> list[dict]:
    if table == "csv_files":
        return [
            {
                "file_id": 1000 + n,
                "file_name": name,
                "content": text,
                "arrived_at": dt.datetime(2024 + n % 2, 6, 1),
            }
            for n, (name, text) in enumerate(EXTRA_FILES)
        ]
    if table == "run_logs":
        common_fields = {"logged_at": DST_GAP_TIMESTAMP, "severity": "INFO"}
        return [
            {"log_id": -n, "message": text, **common_fields}
            for n, text in enumerate(EXTRA_MESSAGES, 1)
        ]
    if table == "job_scripts":
        return [
            {"script_id": -n, "script_path": "src/.py", "content": text}
            for n, text in enumerate(EXTRA_SCRIPTS, 1)
        ]
    if table == "mask_rules":
        return [
            {
                "table_name": "recon_items",
                "column_names": [None, "", "quantity", "a\\E$1'"],
            }
        ]
    return []


def _inject_edge_cases(table: str, schema: pa.Schema, rows: list[dict]) -> list[dict]:
    rng = random.Random(table)
    skewed_col = SKEWED_COLUMNS.get(table)
    for row in rows:
        for field in list(schema)[1:]:
            if field.name not in NON_NULL_COLUMNS and (table, field.name) != (
                "recon_matches",
                "item_id",
            ):
                if rng.random() < 0.04:
                    row[field.name] = rng.choice(
                        [None, *EDGE_CASE_VALUES.get(field.type, [])]
                    )
        if skewed_col and rng.random() < 1 / 3:
            row[skewed_col] = rows[1][skewed_col]
    if table not in UNIQUE_KEY_TABLES:
        rows += rng.choices(rows, k=len(rows) // 20)
        if table != "run_logs":
            key = schema.names[0]
            rows += [
                row | {key: rng.choice(rows)[key]}
                for row in rng.choices(rows, k=len(rows) // 20)
            ]
    rng.shuffle(rows)
    return rows
