"""Tests for data leakage and key validity in exports. All names and keys are fictitious test data."""

import datetime as dt
import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from tabletwin.functions.masks import MissingSaltError
from tabletwin.jobs import privacy
from tabletwin.operators.discovery import Thresholds
from tabletwin.operators.masking import PrivacyRules, mask_table
from tabletwin.plans import synthesis as stages
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tests.support import frame, ks_distance, read_pandas_table, tuples
from tests.test_model import table


def test_identifiers_missed_by_inference_are_reported_and_can_be_masked(
    spark, tmp_path, caplog
):
    account_numbers = [f"ACC-{n:04d}" for n in [*range(50), 0, 1]]
    tables = {
        "accounts": table(spark, number=account_numbers, kind=["a", "b"] * 26),
        "items": table(spark, id=range(520), account=account_numbers * 10),
    }
    synthesis = Synthesis(spark, Settings(str(tmp_path)), tables)
    synthesis.setup()
    assert (
        "accounts.number, items.account;" in caplog.text
        and synthesis.privacy_rules().columns == {"items": ("id",)}
    )
    report, proposed_rules = (
        (tmp_path / name).read_text()
        for name in (stages.EXPOSURE_FILE, stages.PROPOSED_RULES_FILE)
    )
    assert (
        json.loads(report)["exposed"] == ["accounts.number", "items.account"]
        and "ACC-" not in report
    )
    assert json.loads(proposed_rules)["columns"] == {
        "items": ["id", "account"],
        "accounts": ["number"],
    }

    synthesis = Synthesis(spark, Settings(str(tmp_path), mask_exposed=True), tables)
    synthesis.run()
    synthetic = {name: frame(df) for name, df in synthesis.synthetic_tables().items()}
    assert not {*synthetic["accounts"].number, *synthetic["items"].account} & set(
        account_numbers
    )


def test_setup_reuses_profile_unless_stale(spark, tmp_path, monkeypatch):
    profile_calls = []
    profile_dataset = stages.profile_dataset
    monkeypatch.setattr(
        stages,
        "profile_dataset",
        lambda *args: profile_calls.append(1) or profile_dataset(*args),
    )
    synthesis = Synthesis(spark, Settings(str(tmp_path)))
    synthesis.staging().stage({"t": spark.range(5)})
    synthesis.inspect()
    assert synthesis.setup().primary_keys == {"t": ("id",)} and len(profile_calls) == 1
    synthesis.staging().stage({"t": spark.range(5).selectExpr("id % 2 AS id")})
    assert synthesis.setup().primary_keys == {"t": ()}
    lenient_settings = replace(
        synthesis.settings, thresholds=Thresholds(pk_min_uniqueness=0.3)
    )
    assert Synthesis(spark, lenient_settings).setup().primary_keys == {"t": ("id",)}


def test_time_keys_are_masked_one_to_one_to_valid_values(spark):
    date_expr = "date_add(get(array(DATE '0001-01-01', DATE '2020-01-01', DATE '9986-04-24'), int(id % 3)), int(id DIV 3))"
    timestamp_expr = f"CAST({date_expr} AS TIMESTAMP_NTZ) + INTERVAL '86399.25' SECOND"
    keys_df = (
        spark.range(15_001)
        .selectExpr("nullif(id, 15000) AS id")
        .selectExpr(f"{date_expr} AS day", f"{timestamp_expr} AS at")
    )
    masked_df = mask_table(
        keys_df, "t", PrivacyRules({"t": ("day", "at")}, frozenset({"day", "at"})), "s"
    )
    assert (
        masked_df.dtypes == keys_df.dtypes
        and tuples(keys_df)[-2][0] == dt.date.max
        and tuples(masked_df)[-1] == (None, None)
    )
    for original, masked in zip(zip(*tuples(keys_df)), zip(*tuples(masked_df))):
        assert len(set(masked)) == 15_001 and np.equal(original, masked).mean() < 0.002


def test_out_of_range_time_key_raises_instead_of_passing_unmasked(spark):
    out_of_range_df = spark.range(1).selectExpr(
        "date_add(DATE '9999-12-31', int(id) + 1) AS day"
    )
    with pytest.raises(PythonException, match="outside the years 1 to 9999"):
        mask_table(
            out_of_range_df, "t", PrivacyRules({"t": ("day",)}, frozenset({"day"})), "s"
        ).selectExpr("year(day)").collect()


def test_masked_time_keys_are_consistent_across_tables_and_do_not_preserve_intervals(
    spark, awkward_data_dir
):
    mapping = frame(privacy.mask_time_keys(spark, awkward_data_dir))
    assert (
        len(set(zip(mapping.original, mapping.masked)))
        == mapping.original.nunique()
        == mapping.masked.nunique()
    )
    assert mapping.groupby(["table_name", "column_name"]).ngroups == 4
    for (name, column), rows in mapping.groupby(["table_name", "column_name"]):
        original, masked, masked_other = (
            np.array(rows[c], "datetime64[us]")
            for c in ("original", "masked", "masked_other")
        )
        counts = (
            read_pandas_table(awkward_data_dir, name)[column]
            .astype("datetime64[us]")
            .value_counts()
        )
        assert dict(zip(original, rows.row_count)) == dict(
            zip(counts.index.to_numpy(), counts)
        )
        assert (
            set(rows.masked.str.len())
            == set(rows.original.str.len())
            == {26 if column == "loaded_at" else 10}
        )
        assert (
            np.unique(masked - original, return_counts=True)[1].max() <= 2
            and (masked != masked_other).all()
        )
        assert (
            abs(np.corrcoef(original.astype(float), masked.astype(float))[0, 1]) < 0.4
        )


def test_date_and_measure_keys_preserve_types_and_ranges(spark, tmp_path):
    rates = np.random.default_rng(8).lognormal(0, 0.5, 600).round(6)
    days = [dt.date(2024, 1, 1) + dt.timedelta(n // 3) for n in range(600)]
    tables = {
        "pair": table(spark, day=days, rate=rates),
        "alone": table(spark, rate=rates),
    }
    primary_keys = {"pair": ["day", "rate"], "alone": ["rate"]}
    synthesis = Synthesis(
        spark,
        Settings(str(tmp_path), primary_keys=primary_keys, links=[], scale=3),
        tables,
    )
    synthesis.run()
    for name, df in synthesis.synthetic_tables().items():
        synthetic = frame(df)
        assert (
            df.dtypes == tables[name].dtypes
            and synthetic.notna().all(axis=None)
            and not synthetic.duplicated().any()
        )
        assert (
            synthetic.rate.between(rates.min(), rates.max()).all()
            and ks_distance(rates, synthetic.rate) < 0.05
        )
