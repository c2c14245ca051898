"""Tests that synthetic data preserves the ordering of date and timestamp columns and the gaps between them."""

import datetime as dt
import itertools
import json
import math

import numpy as np
import pyarrow as pa
import pytest

from tabletwin.jobs import realism
from tabletwin.model.dataset import Refinements
from tabletwin.operators.order_rules import (
    OrderRule,
    check_order_rules,
    discover_order_rules,
)
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import ORDER_RULES_FILE, Synthesis
from tests.support import (
    assert_similar_distributions,
    frame,
    ks_distance,
    read_pandas_table,
)
from tests.test_model import table


def find_order_rules(pdf):
    gaps = {
        (a, b): (pdf[b] - pdf[a]).dropna() for a, b in itertools.permutations(pdf, 2)
    }
    return {
        pair: gap for pair, gap in gaps.items() if len(gap) and (gap.dt.days >= 0).all()
    }


def assert_rules_preserved(real, synthetic):
    real = real.astype("datetime64[us]")
    synthetic = synthetic.astype("datetime64[us]")
    synthetic_gaps = find_order_rules(synthetic)
    assert_similar_distributions(real, synthetic, real.columns)
    for pair, gap in find_order_rules(real).items():
        assert pair in synthetic_gaps and ks_distance(
            gap, synthetic_gaps[pair]
        ) <= 0.03 + 2.5 / math.sqrt(len(gap)), pair


def test_rule_requires_supporting_row_and_no_violations(spark):
    noon = dt.datetime(2024, 3, 10, 12)
    tables = {
        "t": table(
            spark,
            day=[noon.date(), noon.date(), None],
            at=[noon, dt.datetime(2024, 3, 10), None],
            nearly=[
                noon + dt.timedelta(1),
                dt.datetime(2024, 3, 9, 23, 59, 59, 999_999),
                None,
            ],
            apart=[None, None, noon],
        )
    }
    assert discover_order_rules(tables, {"t": tables["t"].columns}) == [
        OrderRule("t", "day", "at")
    ]
    assert list(
        check_order_rules(tables, [OrderRule("t", "at", "nearly")]).values()
    ) == [(2, 1)]


def test_export_preserves_chained_rules_with_mixed_types_and_nulls(spark, tmp_path):
    rng, n = np.random.default_rng(1), 6_000

    def add_random_delay(timestamps, mean_seconds):
        return timestamps + rng.exponential(mean_seconds * 1e6, n).astype("m8[us]")

    def inject_nulls(timestamps, null_rate):
        return pa.array(timestamps, mask=rng.random(n) < null_rate)

    ordered_at = np.datetime64("2024-01-01", "us") + rng.integers(
        0, 700 * 86_400, n
    ).astype("m8[s]")
    paid_at = add_random_delay(ordered_at, 60)
    real = table(
        spark,
        id=range(n),
        born=(np.datetime64("1950-01-01") + rng.integers(0, 18_000, n)).astype("M8[D]"),
        ordered=inject_nulls(ordered_at, 0.1),
        **{"logged at": ordered_at},
        paid=inject_nulls(paid_at, 0.3),
        delivered=inject_nulls(
            add_random_delay(paid_at, 3 * 86_400).astype("M8[D]") + 1, 0.2
        ),
    )
    settings = Settings(
        str(tmp_path),
        primary_keys={"t": ["id"]},
        links=[],
        refinements=Refinements(order_rules=True),
    )
    pipeline = Synthesis(spark, settings, {"t": real})
    pipeline.run(inspect=False)
    synthetic = pipeline.synthetic_tables()["t"]
    assert synthetic.dtypes[1:] == real.dtypes[1:]
    assert_rules_preserved(frame(real.drop("id")), frame(synthetic.drop("id")))
    report = json.loads((tmp_path / ORDER_RULES_FILE).read_text())
    assert {(rule["earlier"], rule["later"]) for rule in report} == set(
        find_order_rules(frame(real.drop("id")))
    )
    assert all(rule["rows"] and not rule["broken"] for rule in report)


@pytest.mark.parametrize("folder", ["awkward_data_dir", "largest_data_dir"])
def test_job_preserves_order_rules_for_items_and_deals(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result = frame(realism.generate_ordered_columns(spark, folder))
    for name, (_, *time_columns) in realism.KEYS_AND_TIMES.items():
        real = read_pandas_table(folder, name)
        synthetic = result[result.table_name == name]
        assert len(real) == len(synthetic) == synthetic.row_key.nunique()
        assert_rules_preserved(real[time_columns], synthetic[time_columns])
