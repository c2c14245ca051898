import gzip
import hashlib
import random

import pytest

from tabletwin.llm import jobs, jobs_sql, warc
from tests.llm.support import table
from tests.support import assert_matches_sql, assert_same_rows, frame, tuples

SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(target_uri, payload, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {target_uri}\r\ncontent-length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_write_read_round_trip_preserves_pages(spark, tmp_path, as_if_large):
    large_html, small_html = "é" * 500, "x" * 999
    long_random_html = random.Random(9).randbytes(10**6).hex()
    edge_cases = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        None,
        "",
        "\x00\x1f\x8b😀",
        long_random_html,
    ]
    responses = [
        (n, f"u{n}", html)
        for n, html in enumerate([*edge_cases, small_html, small_html])
    ]
    responses += [
        (900, None, large_html),
        (900, None, large_html),
        (None, "no id", "x"),
    ]
    revisits = [(n, "u", large_html) for n in [*range(100, 400), None]]
    output_dir = str(tmp_path / "odd [name] 100%")
    assert warc.write_warc(
        table(spark, responses + revisits, SCHEMA), output_dir
    ) == len(responses + revisits)

    def build_expected_row(page_id, url, html, record_type):
        payload = (html or "").encode()
        is_revisit = record_type == "revisit"
        digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
        return (
            page_id,
            url,
            record_type,
            b"" if is_revisit else payload,
            len(payload),
            digest,
            900 if is_revisit else None,
        )

    records_df = warc.read_warc(spark, output_dir, split_bytes=5000)
    assert_same_rows(
        records_df.select(
            "page_id",
            "url",
            "record_type",
            "payload",
            "stated_bytes",
            "stated_digest",
            "refers_to",
        ),
        [build_expected_row(*page, "response") for page in responses]
        + [build_expected_row(*page, "revisit") for page in revisits],
    )
    records = frame(records_df)
    assert set(records.refers_to_record.dropna()) == set(
        records.record_id[records.page_id == 900]
    )


def test_split_reader_matches_sequential_read(spark, data_dir, tmp_path):
    warc.write_warc(
        spark.read.parquet(f"{data_dir}/pages.parquet"), str(tmp_path / "out")
    )
    expected = []
    for archive in (tmp_path / "out").iterdir():
        with gzip.open(archive) as stream:
            while stream.readline():
                header = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(header["Content-Length"]) + 4)[:-4]
                expected.append(
                    (
                        header["WARC-Target-URI"],
                        header["WARC-Type"],
                        block.partition(b"\r\n\r\n")[2],
                    )
                )
    records_df = warc.read_warc(spark, str(tmp_path / "out"), split_bytes=3001)
    assert_same_rows(records_df.select("url", "record_type", "payload"), expected)


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    warc.write_warc(
        table(spark, [(1, "u\r\nPage-ID: 2\r\n\r\n", "x")], SCHEMA),
        str(tmp_path / "out"),
    )
    [archive] = (tmp_path / "out").iterdir()
    assert gzip.decompress(archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    records_df = warc.read_warc(spark, str(tmp_path / "out"))
    assert tuples(records_df.select("page_id", "url")) == [
        (1, "u%0D%0APage-ID: 2%0D%0A%0D%0A")
    ]


@pytest.mark.parametrize("split_bytes", [997, 30_000, 1 << 25])
def test_reads_each_record_once_despite_nested_archives_and_corruption(
    spark, tmp_path, split_bytes
):
    rng = random.Random(10)
    nested_archive = b"".join(
        make_gzip_member("inner", rng.randbytes(3000)) for _ in range(50)
    )
    payloads = [
        *(rng.randbytes(rng.randrange(6000)) + warc.GZIP_MAGIC for _ in range(60)),
        nested_archive,
        b"last",
    ]
    members = [
        make_gzip_member(n, payload, level=0) for n, payload in enumerate(payloads)
    ]
    # Deliberately corrupt the archive with two truncated records: one mid-file and one at the end.
    truncated = [members[30][:-20], members[0][:40]]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*members[:30], truncated[0], *members[31:], truncated[1]])
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = warc.read_warc(spark, str(tmp_path), split_bytes).select(
        "record_type", "url", "payload", "stored_bytes"
    )
    expected = [
        ("resource", str(n), payload, len(members[n]))
        for n, payload in enumerate(payloads)
        if n != 30
    ]
    assert_same_rows(
        records_df,
        expected + [("damaged", None, None, len(member)) for member in truncated],
    )


def test_handles_split_boundary_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(make_gzip_member(n, b"x") for n in range(4))
    )
    assert_same_rows(
        warc.read_warc(spark, str(tmp_path), 1).select("url"),
        [(str(n),) for n in range(4)],
    )


def test_empty_input_writes_no_records_and_existing_output_dir_raises(spark, tmp_path):
    assert warc.write_warc(table(spark, [], SCHEMA), str(tmp_path / "out")) == 0
    assert warc.read_warc(spark, str(tmp_path / "out")).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, [], SCHEMA), str(tmp_path / "out"))


def test_job_matches_reference_sql(spark, data_dir, tmp_path):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    pages_df.union(
        pages_df.selectExpr("page_id + 1000", "url", "html")
    ).toPandas().to_parquet(tmp_path / "pages.parquet")
    assert_matches_sql(
        jobs.archive_pages(spark, str(tmp_path)), jobs_sql.ARCHIVED_PAGES, str(tmp_path)
    )
