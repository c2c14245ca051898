"""Tests that single-file output contains every line exactly once, in order."""

import pytest

from tabletwin.sources import files
from tabletwin.sources.single_file import write_lines


def test_writes_partitions_to_single_file_in_order(spark, tmp_path):
    filtered_df = spark.range(5_000, numPartitions=10).filter(
        "id NOT BETWEEN 1000 AND 2999"
    )
    lines_df = filtered_df.selectExpr("repeat('é', id % 4) || id")
    path = tmp_path / "new folder" / "_lines [1].csv"
    write_lines(lines_df, str(path), header="größe")
    expected = [
        "größe",
        *("é" * (n % 4) + str(n) for n in range(5_000) if not 1_000 <= n < 3_000),
        "",
    ]
    assert path.read_bytes() == "\n".join(expected).encode()
    with pytest.raises(FileExistsError):
        write_lines(lines_df, str(path))


def test_empty_dataframe_writes_empty_file(spark, tmp_path):
    write_lines(spark.range(0).selectExpr("string(id)"), str(tmp_path / "empty.csv"))
    assert (tmp_path / "empty.csv").read_bytes() == b""


def test_concatenates_part_files_in_given_order(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name * 3)
    files.concatenate(
        spark, [str(tmp_path / name) for name in "ba"], str(tmp_path / "whole")
    )
    assert (tmp_path / "whole").read_text() == "bbbaaa"
