"""Tests that incremental merges read only stored keys in the batch's key ranges and match a full recompute."""

from collections import Counter

from tabletwin.model.incremental import RunningCounts, build_key_range_filter
from tests.support import assert_same_rows

KEY_EXPR = "format_string('CASE-%07d', id)"


def test_key_range_pushdown_skips_most_stored_keys_despite_late_arrivals(
    spark, tmp_path, capsys
):
    counts = RunningCounts(spark, str(tmp_path), foreign_keys=["case_id"])
    counts.merge(0, spark.range(100_000).selectExpr(f"{KEY_EXPR} AS case_id"))
    batch_df = spark.range(102_000).filter("id >= 99000 OR id IN (7, 41234)")
    range_filter = build_key_range_filter(
        batch_df.selectExpr("0 AS subject", f"{KEY_EXPR} AS value")
    )
    filtered_df = counts.store.read("keys").filter(range_filter)
    assert filtered_df.count() == 1_002
    filtered_df.explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert "GreaterThanOrEqual(value,CASE-0041234)" in pushed_filters


def test_merging_edge_case_keys_and_empty_batches_matches_full_recompute(
    spark, tmp_path
):
    edge_case_keys = [
        None,
        "",
        " ",
        "it's",
        "\\",
        "\0",
        "é",
        "\uffff",
        "😀",
        "x" * 500,
        "x" * 500 + "y",
    ]
    first_batch = [(key, str(n % 3)) for n, key in enumerate(edge_case_keys)] + [
        (str(n), None) for n in range(300)
    ]
    batches = [
        first_batch,
        [],
        first_batch[::2] + [(str(n), "new") for n in range(250, 400)],
    ]
    counts = RunningCounts(spark, str(tmp_path), foreign_keys=["a", "b"])
    for batch_id, rows in enumerate(batches):
        counts.merge(batch_id, spark.createDataFrame(rows, "a string, b string"))
    fanout_by_key = Counter(
        pair
        for rows in batches
        for row in rows
        for pair in zip("ab", row)
        if pair[1] is not None
    )
    histogram = Counter(
        (column, fanout) for (column, _), fanout in fanout_by_key.items()
    )
    assert_same_rows(
        counts.size_histogram(),
        [(*bucket, num_keys) for bucket, num_keys in histogram.items()],
    )
