"""Tests that synthetic time series preserve date ranges and patterns, with valid keys at any scale."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tabletwin.jobs import dealing
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.model.identifiers import KeysExhaustedError
from tabletwin.schema import Link, RelationalSchema
from tests.support import (
    assert_referential_integrity,
    normalize_missing,
    frame,
    ks_distance,
    rank_correlation,
    read_pandas_table,
)
from tests.test_model import table


def traits(df):
    df = df.set_axis(["entity", "day", "value"], axis=1).sort_values(["entity", "day"])
    by_entity = df.groupby("entity")
    fractions = [(df.day.dt.weekday > 4).mean(), df.value.isna().mean()]
    distributions = {
        "lengths": by_entity.size(),
        "first dates": by_entity.day.min(),
        "dates": df.day,
        "gaps": by_entity.day.diff().dropna(),
        "values": df.value.dropna(),
        "changes": by_entity.value.diff().dropna(),
    }
    return [
        *fractions,
        rank_correlation(df.value, by_entity.value.shift()),
    ], distributions


def assert_similar_series(real, synthetic, slack):
    (expected_stats, expected_dists), (actual_stats, actual_dists) = traits(
        real
    ), traits(synthetic)
    tolerance = slack + 2 / math.sqrt(len(expected_dists["lengths"]))
    assert not synthetic.duplicated(list(synthetic)[:2]).any() and len(
        actual_dists["lengths"]
    ) == 2 * len(expected_dists["lengths"])
    assert actual_stats == pytest.approx(expected_stats, abs=tolerance)
    for name, values in expected_dists.items():
        assert ks_distance(values, actual_dists[name]) <= tolerance, name
    for name in ("dates", "values"):
        assert (
            actual_dists[name]
            .between(expected_dists[name].min(), expected_dists[name].max())
            .all()
        ), name


@pytest.mark.parametrize("folder", ["awkward_data_dir", "larger_data_dir"])
def test_job_preserves_date_patterns_and_value_changes(spark, request, folder):
    folder = request.getfixturevalue(folder)
    real = (
        normalize_missing(read_pandas_table(folder, "desk_fixings"))
        .groupby(["series_id", "fix_date"], as_index=False)
        .rate.max()
    )
    synthetic = frame(dealing.generate_time_series(spark, folder)).sort_values(
        ["series_id", "fix_date"]
    )
    assert_similar_series(real, synthetic, slack=0.02)
    rate_windows = [
        set(zip(df.rate, df.rate[1:], df.rate[2:]))
        for df in (real.dropna(), synthetic.dropna())
    ]
    assert len(rate_windows[0] & rate_windows[1]) <= 2


def test_child_series_preserves_weekday_dates_and_per_account_stddev(spark):
    rng = np.random.default_rng(1)
    days = pd.bdate_range("2024-01-01", "2024-12-31").date
    start_offsets = rng.integers(0, len(days), 800)
    account_ids = np.repeat(np.arange(800), len(days) - start_offsets)
    day = np.concatenate([days[start:] for start in start_offsets])
    balance = (
        100 * rng.normal(size=800)[account_ids] + 10 * rng.normal(size=len(account_ids))
    ).round(2)
    tables = {
        "accounts": table(spark, id=range(1_000)),
        "balances": table(
            spark,
            account=account_ids,
            day=day,
            balance=balance,
            source=rng.choice(["a", "b"], len(account_ids)),
        ),
    }
    link = Link("balances", "account", "accounts", "id")
    series_keys = {"balances": ["account", "day"]}
    schema = RelationalSchema.declare(tables, series_keys, [link])
    generated = generate(
        fit_dataset(tables, schema, refinements=Refinements(time_series=series_keys)),
        scale=2,
    )
    assert generated["balances"].dtypes == tables["balances"].dtypes
    real = frame(tables["balances"])
    synthetic = {name: frame(df) for name, df in generated.items()}
    assert_referential_integrity(synthetic, [link], filled=True)
    assert_similar_series(real.iloc[:, :3], synthetic["balances"].iloc[:, :3], slack=0)
    assert (synthetic["balances"].day.dt.weekday > 4).mean() < 0.001
    median_stddevs = [
        df.groupby("account").balance.std().median()
        for df in (real, synthetic["balances"])
    ]
    assert median_stddevs[1] == pytest.approx(median_stddevs[0], rel=0.1)


def test_composite_key_stays_unique_and_in_date_range_at_five_million_rows(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n // 2) for n in range(1_000)]
    tables = {
        "rates": table(spark, day=days, rate=np.random.default_rng(2).random(1_000))
    }
    synthetic = generate(
        fit_dataset(
            tables, RelationalSchema.declare(tables, {"rates": ["day", "rate"]})
        ),
        5_000,
    )["rates"]
    key_stats = synthetic.selectExpr(
        "count(DISTINCT day, rate)", "min(day)", "max(day)"
    ).first()
    assert key_stats == (5_000_000, days[0], days[-1])
    with pytest.raises(KeysExhaustedError, match="rates.day alone"):
        generate(
            fit_dataset(tables, RelationalSchema.declare(tables, {"rates": ["day"]})),
            5_000,
        )
