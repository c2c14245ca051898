"""Tests for rule-based demo data generation."""

import math

import numpy as np
import pandas as pd
import pytest

from tabletwin.jobs import demo as jobs
from tabletwin.operators import demo
from tabletwin.operators.discovery import profile_dataset
from tabletwin.schema import Link
from tests.support import (
    assert_same_rows,
    frame,
    ks_distance,
    rank_correlation,
    read_pandas_table,
    tuples,
)

DAYS = pd.date_range("2023-01-01", "2024-12-31")


def assert_proportions(values, expected):
    expected = (
        expected
        if isinstance(expected, dict)
        else dict.fromkeys(expected, 1 / len(expected))
    )
    proportions = values.fillna("null").value_counts(normalize=True).to_dict()
    assert proportions == pytest.approx(expected, abs=2 / math.sqrt(len(values)))


def make_codes(prefix, count, digits=2):
    return [f"{prefix}{n:0{digits}d}" for n in range(1, count + 1)]


def test_accounts(spark, data_dir):
    accounts = frame(demo.demo_accounts(spark, 20_000))
    assert accounts.account_number.str.fullmatch(r"[A-Z]{4}-\d{5}").all()
    assert_proportions(
        accounts.sub_account_number + accounts.source_application_instance,
        [a + b for a in make_codes("", 3) for b in make_codes("INST", 3, 1)],
    )
    assert_proportions(accounts.source_application, ["LEDGER_SYS", "STATEMENT_SYS"])
    assert_proportions(
        accounts.line_of_business_name + accounts.line_of_business_code,
        ["EquitiesEQ", "FixedIncomeFI", "DerivativesDER", "FXFX"],
    )
    assert_proportions(accounts.client, make_codes("CLIENT-", 99))
    assert_proportions(accounts.prod_parallel_flag, {"Y": 0.2, "null": 0.8})
    assert jobs.demo_accounts(spark, data_dir).count() == len(
        read_pandas_table(data_dir, "recon_accounts")
    )


def test_exceptions(spark, data_dir):
    exceptions = frame(demo.demo_exceptions(spark, 20_000))
    assert list(exceptions.exception_id) == make_codes("EXC-", 20_000, 4)
    assert_proportions(
        exceptions.exception_type + exceptions.exception_status,
        ["BREAKOPEN", "BREAKCLOSED", "WARNINGOPEN", "WARNINGCLOSED"],
    )
    assert (
        set(exceptions.created_date) == set(DAYS)
        and ks_distance(exceptions.created_date, DAYS) < 0.015
    )
    assert jobs.demo_exceptions(spark, data_dir).count() == len(
        read_pandas_table(data_dir, "recon_exceptions")
    )


def test_items_are_numbered_in_exception_order_and_inherit_account_columns(
    spark, awkward_data_dir
):
    items = frame(jobs.demo_items(spark, awkward_data_dir)).sort_values("item_id")
    assert (
        list(items.item_id) == make_codes("ITM-", len(items), 4)
        and items.exception_id.is_monotonic_increasing
    )
    assert set(items.exception_id) == set(
        read_pandas_table(awkward_data_dir, "recon_exceptions").exception_id
    )
    inherited_columns = list(demo.INHERITED_FROM_ACCOUNT)
    accounts = read_pandas_table(awkward_data_dir, "recon_accounts")[inherited_columns]
    assert set(items[inherited_columns].itertuples(index=False)) == set(
        accounts.itertuples(index=False)
    )
    assert_proportions(items.exception_id.value_counts(), range(2, 7))
    assert_proportions(items.item_type, ["Ledger", "Statement", "null"])
    assert_proportions(items.reason_code, make_codes("R", 15))
    assert_proportions(
        items.executive_reason_code,
        {"null": 0.4} | dict.fromkeys(make_codes("ER", 10), 0.06),
    )


def test_match_groups_are_random_with_uniformly_distributed_sizes(
    spark, larger_data_dir
):
    matched = frame(jobs.demo_matched_items(spark, larger_data_dir))
    group_sizes = matched.match_id.value_counts().sort_index()
    assert sorted(matched.item_id) == sorted(
        set(read_pandas_table(larger_data_dir, "recon_items").item_id)
    )
    assert list(group_sizes.index) == make_codes("MATCH-", len(group_sizes), 4)
    assert_proportions(group_sizes[:-1], [2, 3, 4])
    assert_proportions(matched.match_type, ["AUTO", "MANUAL"])
    assert (
        abs(rank_correlation(matched.item_id, matched.match_id))
        < 0.03
        > ks_distance(matched.matched_date, DAYS)
    )


@pytest.mark.parametrize("count", range(9))
def test_no_singleton_match_group_unless_input_has_one_item(spark, count):
    matched = frame(
        demo.demo_matched_items(spark.range(count).selectExpr("string(id) AS item_id"))
    )
    group_sizes = matched.match_id.value_counts().sort_index().to_numpy()
    assert group_sizes.sum() == count and np.isin(group_sizes[:-1], [2, 3, 4]).all()
    assert count <= 1 or 2 <= group_sizes[-1] <= 5


@pytest.mark.parametrize("job", [jobs.demo_items, jobs.demo_matched_items])
def test_output_is_independent_of_partitioning(spark, awkward_data_dir, request, job):
    expected = tuples(job(spark, awkward_data_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(job(spark, awkward_data_dir), expected)


def test_discovery_infers_demo_schema(spark):
    tables = demo.demo_dataset(spark, accounts=1_000, exceptions=10_500)
    items = frame(tables["items"])
    numeric_ids = pd.DataFrame(
        {name: items[name].str[4:].astype(int) for name in ("item_id", "exception_id")}
    )
    assert numeric_ids.sort_values("item_id").exception_id.is_monotonic_increasing
    schema = profile_dataset(tables).confirm()
    assert [key for (key,) in schema.primary_keys.values()] == [
        "account_number",
        "exception_id",
        "item_id",
        "item_id",
    ]
    assert schema.links == (
        Link("items", "exception_id", "exceptions", "exception_id"),
        Link("items", "account_number", "accounts", "account_number"),
        Link("matched_items", "item_id", "items", "item_id"),
    )


def test_dataset_overwrite_requires_force(spark, data_dir, tmp_path):
    rows = frame(jobs.generate_demo_dataset(spark, data_dir, str(tmp_path)))
    with pytest.raises(FileExistsError):
        demo.write_demo_dataset(spark, str(tmp_path))
    sizes = [
        len(read_pandas_table(data_dir, table))
        for table in ("recon_accounts", "recon_exceptions")
    ]
    assert (
        demo.write_demo_dataset(spark, str(tmp_path), *sizes, force=True)
        == rows.table_name.value_counts().to_dict()
    )
