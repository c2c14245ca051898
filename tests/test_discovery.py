"""Corner cases of profiling, primary and foreign key discovery, and validation."""

import decimal
import itertools
import json

from tabletwin.jobs.datasets import STAR_TABLES, STAR_LINKS
from tabletwin.operators import counting
from tabletwin.operators.discovery import (
    Profile,
    Thresholds,
    discover_keys_and_inclusions,
    profile_dataset,
)
from tabletwin.operators.fidelity import numeric_similarity
from tabletwin.operators.integrity import prune_orphans
from tabletwin.operators.keys import find_key_candidates
from tabletwin.operators.profiling import column_stats, composite_stats, table_summary
from tabletwin.operators.validation import ValidationReport, validate
from tabletwin.runtime import create_local_df
from tabletwin.schema import Link, compute_lineage
from tabletwin.sources.parquet import read_tables
from tests.support import assert_same_rows, frame, tuples


def column(spark, values, ddl):
    return create_local_df(spark, [(value,) for value in values], ddl)


def test_candidate_key_allows_one_duplicate_per_thousand_but_no_nulls(spark):
    df = spark.range(1_000).selectExpr(
        "greatest(id, 1) AS a",
        "greatest(id, 2) AS b",
        "nullif(id, 5) AS c",
        "array(id) AS d",
    )
    assert find_key_candidates({"t": df}, max_size=1) == [("t", ("a",), 0.999)]


def test_composite_values_are_compared_field_by_field(spark):
    pairs = [
        (None, "x"),
        ("", "x"),
        ("a|b", "c"),
        ("a", "b|c"),
        ("x", None),
        ("x", None),
    ]
    assert tuples(
        composite_stats({"t": create_local_df(spark, pairs, "a string, b string")})
    ) == [("t", "a", "b", 6, 5, 3)]


def test_composite_counts_are_exact_when_hot_key_exceeds_block_size(spark, monkeypatch):
    for name, value in {
        "BLOCK_ROWS": 100,
        "MAX_TASK_ROWS": 500,
        "FEW_TUPLES": 50,
    }.items():
        monkeypatch.setattr(counting, name, value)
    edge_case_expr = "CASE id % 9 WHEN 1 THEN 0D WHEN 2 THEN -0D WHEN 4 THEN double('nan') WHEN 5 THEN NULL ELSE id % 700 END"
    df = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 2) AS a",
        f"{edge_case_expr} AS b",
        "string(id % 7) AS c",
    )
    pandas_df = frame(df)
    pairs = [pandas_df[list(pair)] for pair in itertools.combinations("abc", 2)]
    expected = [
        ("t", *pair, 3_000, len(pair.drop_duplicates()), 3_000 - len(pair.dropna()))
        for pair in pairs
    ]
    assert_same_rows(composite_stats({"t": df}), expected)


def test_long_strings_differing_in_last_character_are_distinct(spark):
    df = column(spark, ["x" * 50_000 + suffix for suffix in "aab"], "`a b` string")
    assert tuples(column_stats({"t": df})) == [("t", "a b", 3, 2, 0)]


def test_null_ratios_round_half_to_even(spark):
    assert (
        tuples(table_summary({"t": spark.range(32).selectExpr("nullif(id, 0) AS a")}))[
            0
        ][-1]
        == 0.0312
    )


def test_link_discovery_uses_distinct_values_and_deduplicates_bidirectional_links(
    spark,
):
    tables = {
        "b": column(spark, range(10), "id int"),
        "a": column(spark, range(10), "id bigint"),
        "c": create_local_df(
            spark,
            [(n, None, str(n)) for n in [*range(9), *[77] * 50]],
            "ref double, blank int, text string",
        ),
    }
    profile = profile_dataset(tables)
    assert profile.links == {
        Link("b", "id", "a", "id"): 1.0,
        Link("c", "ref", "b", "id"): 0.9,
        Link("c", "ref", "a", "id"): 0.9,
    }
    assert Profile.from_json(json.loads(json.dumps(profile.to_json()))) == profile
    confirmed = profile.confirm({"a": [], "c": ["text", "ref"]}, links=[])
    assert (
        confirmed.primary_keys == {"b": ("id",), "a": (), "c": ("text", "ref")}
        and not confirmed.links
    )


def test_mixed_numeric_types_compare_by_exact_value(spark):
    tables = {
        "longs": column(spark, [0, 2**53 + 1, 2**63 - 1, 10**7], "n bigint"),
        "doubles": column(
            spark, [-0.0, float(2**53), float(2**63), 1e7, 2.5], "n double"
        ),
        "decimals": column(
            spark,
            map(decimal.Decimal, ["0.00", str(2**53 + 1), "2.50"]),
            "n decimal(30,2)",
        ),
    }
    ratios = discover_keys_and_inclusions(tables)[1].where("child_table < parent_table")
    expected = [
        ("decimals", "doubles", 2),
        ("decimals", "longs", 2),
        ("doubles", "longs", 2),
    ]
    assert_same_rows(
        ratios.select("child_table", "parent_table", "matched_distinct"), expected
    )


def test_link_discovery_handles_more_than_64_columns(spark):
    wide_df = spark.range(20).selectExpr(
        *(f"id % 5 + {0 if n == 69 else 1_000} AS c{n}" for n in range(70))
    )
    profile = profile_dataset(
        {"wide": wide_df, "keys": spark.range(5)}, Thresholds(max_composite_key_size=1)
    )
    assert list(profile.links) == [Link("wide", "c69", "keys", "id")]


def test_min_parent_coverage_filters_false_positive_links_on_dense_keys(
    spark, larger_data_dir
):
    thresholds = Thresholds(max_composite_key_size=1, min_parent_coverage=0.9)
    assert set(
        profile_dataset(
            read_tables(spark, larger_data_dir, STAR_TABLES), thresholds
        ).links
    ) == set(STAR_LINKS)


def test_tables_in_or_downstream_of_cycle_have_no_depth():
    links = [
        Link(child, "up", parent, "id")
        for child, parent in ["ab", "ba", "ca", "ar", "dr", "ed", "er"]
    ]
    assert compute_lineage("abcder", links) == [
        ("a", 2, 2, True, None),
        ("b", 1, 2, True, None),
        ("c", 1, 3, False, None),
        ("d", 1, 1, False, 1),
        ("e", 2, 2, False, 2),
        ("r", 0, 0, False, 0),
    ]


def test_large_integers_are_compared_without_precision_loss(spark):
    real, synthetic = ({"t": column(spark, [2**60 + n], "n bigint")} for n in (0, 1))
    assert tuples(numeric_similarity(real, synthetic, [("t", "n")])) == [
        ("t", "n", 1.0, 1, 0.0, 0.0)
    ]


def test_external_csv_validation_reports_findings_without_raising(spark, tmp_path):
    real = {
        name: column(spark, ["1", "2", "2", None], "id string")
        for name in ("parent", "child", "renamed", "absent")
    }
    csv_contents = {
        "parent": "id\n1\n1\n",
        "child": 'id\n1\nx\nx\n""\n',
        "renamed": "ID\n1\n",
        "more": "a\n",
    }
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    report = validate(
        real,
        str(tmp_path),
        [Link(child, "id", "parent", "id") for child in list(real)[1:]],
    )
    assert report.schema_parity[1:] == [
        ("child", [], []),
        ("renamed", ["id"], ["ID"]),
        ("absent", ["id"], []),
    ]
    assert [entry.orphan_rows for entry in report.fk_integrity] == [2, 0, 0]
    assert [entry[1:] for entry in report.cardinality_similarity[:2]] == [
        (1.5, 1.5, 1.5, 1.5),
        (1.5, 0, 1.5, 0),
    ]
    report.save(spark, str(tmp_path / "reports"))
    assert ValidationReport.load(spark, str(tmp_path / "reports")) == report
    assert (
        "| child.id -> parent.id | 2 |"
        in (tmp_path / "reports/validation.md").read_text()
    )


def test_orphan_pruning_cascades_only_when_no_parent_row_remains(spark):
    ddl = "id int, up int"
    tables = {
        "d": create_local_df(spark, [(1, 1), (2, 2)], ddl),
        "c": create_local_df(spark, [(1, 1), (2, 2), (2, 9), (3, None)], ddl),
        "b": create_local_df(spark, [(1, 1), (1, 9), (2, 9)], ddl),
        "a": create_local_df(spark, [(1, None)], ddl),
    }
    pruned = prune_orphans(
        tables,
        [Link(child, "up", parent, "id") for child, parent in ["dc", "cb", "ba"]],
    )
    assert {
        table: sorted(row[:3] for row in tuples(df))
        for table, df in pruned.removed.items()
    } == {
        "b": [(1, 9, 1), (2, 9, 1)],
        "c": [(2, 2, 2), (2, 9, 1)],
        "d": [(2, 2, 3)],
    }
    assert tuples(pruned.removed["d"].select("broken_link")) == [("d.up -> c.id",)]
    assert [df.count() for df in pruned.kept.values()] == [1, 2, 1, 1]
