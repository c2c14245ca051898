"""Tests that synthetic data preserves numeric constraints: sums, products and inequalities."""

import json
from decimal import Decimal
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa

from tabletwin.model.dataset import Refinements
from tabletwin.model.generation import sample_like
from tabletwin.operators.number_rules import (
    AT_MOST,
    SUM,
    NumberRule,
    check_number_rules,
    discover_number_rules,
)
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import NUMBER_RULES_FILE, Synthesis
from tests.support import frame, ks_distance
from tests.test_model import table


def find_number_rules(pdf):
    """Find numeric rules by brute force, allowing for sums and products rounded to cents."""
    pdf = pdf.astype(float)
    rules = {
        f"{a} <= {b}" for a, b in permutations(pdf, 2) if not (pdf[a] > pdf[b]).any()
    }
    for a, b in combinations(pdf, 2):
        for op, values in {"+": pdf[a] + pdf[b], "*": pdf[a] * pdf[b]}.items():
            rules |= {
                f"{c} = {a} {op} {b}"
                for c in set(pdf) - {a, b}
                if (pdf[c] - values).abs().max() < 0.00501
            }
    return rules


def test_single_violation_in_any_partition_rejects_rule(spark):
    df = spark.range(3_000, numPartitions=5).selectExpr(
        "id + 2 AS a",
        "CASE id WHEN 7 THEN double('nan') WHEN 8 THEN double('inf') WHEN 9 THEN NULL ELSE id % 7 + 2.25 END AS `b.c`",
        "float(a + id % 7 + 2.25) AS total",
        "IF(id = 2999, -1, a * (id % 7 + 2.25)) AS nearly",
        "IF(id < 5, -9, NULL) AS rare",
    )
    tables = {"t": df, "empty": df.limit(0)}
    columns = dict.fromkeys(["t", "empty"], df.columns)
    row_counts = {
        rule.label: check.rows
        for rule, check in discover_number_rules(tables, columns).items()
    }
    assert row_counts == {
        "a <= total": 3_000,
        "b.c <= total": 2_997,
        "total = a + b.c": 2_997,
    }
    rules = [
        NumberRule("t", "a", AT_MOST, ("nearly",)),
        NumberRule("empty", "total", SUM, ("a", "b.c")),
    ]
    assert list(check_number_rules(tables, rules).values()) == [(3_000, 1), (0, 0)]


def test_ignores_trivial_formulas_with_zero_or_one(spark):
    df = spark.range(2, 100).selectExpr(
        "id AS a", "id AS copy", "0 AS zero", "1 AS one"
    )
    assert {
        rule.kind for rule in discover_number_rules({"t": df}, {"t": df.columns})
    } == {AT_MOST}


def test_total_preserves_null_rate_and_lower_bound_when_operand_is_null(spark):
    rng, n = np.random.default_rng(2), 4_000
    amount = rng.integers(1, 9_000, n)
    fee = rng.integers(1, 50, n)
    has_fee = rng.random(n) < 0.7
    fees = pa.array(fee, mask=~has_fee)
    totals = pa.array(amount + fee, mask=~has_fee & (rng.random(n) < 0.6))
    real = table(spark, id=range(n), amount=amount, fee=fees, total=totals)
    synthetic = frame(
        sample_like(
            real, "id", refinements=Refinements(dependencies=True, number_rules=True)
        )
    )
    with_fee = synthetic[synthetic.fee.notna()]
    without_fee = synthetic[synthetic.fee.isna()]
    assert (with_fee.total == with_fee.amount + with_fee.fee).all()
    assert (
        abs(without_fee.total.isna().mean() - totals.null_count / fees.null_count)
        < 0.05
    )
    assert not (without_fee.total < without_fee.amount).any()


def test_export_preserves_chained_formulas_and_narrow_ranges(spark, tmp_path):
    rng, n = np.random.default_rng(1), 5_000
    units = rng.integers(1, 40, n)
    price = rng.lognormal(3, 0.8, n).round(2)
    net = (units * price).round(2)
    freight = rng.lognormal(3, 0.5, n).round(2)
    total = (net + freight).round(2)
    base_price = rng.lognormal(4, 1, n)
    start = rng.integers(-50_000, 50_000, n)
    real = {
        "invoices": table(
            spark,
            units=units,
            price=price,
            net=net,
            freight=freight,
            total=pa.array(
                [Decimal(f"{value:.2f}") for value in total], pa.decimal128(12, 2)
            ),
            paid=pa.array(
                (total * rng.uniform(0.5, 1, n)).round(2), mask=rng.random(n) < 0.2
            ),
        ),
        "ranges": table(
            spark,
            low=(base_price * (1 - rng.uniform(0, 0.02, n))).round(4),
            close=pa.array(base_price.round(4), mask=rng.random(n) < 0.1),
            high=(base_price * (1 + rng.uniform(0, 0.02, n))).round(4),
            **{"from": start, "up.to": start + rng.integers(0, 30, n)},
        ),
    }
    settings = Settings(
        str(tmp_path),
        primary_keys=dict.fromkeys(real, []),
        links=[],
        refinements=Refinements(number_rules=True),
    )
    pipeline = Synthesis(spark, settings, real)
    pipeline.run(inspect=False)
    exported = pipeline.synthetic_tables()
    report = json.loads((tmp_path / NUMBER_RULES_FILE).read_text())
    assert all(exported[name].dtypes == real[name].dtypes for name in real)
    real, synthetic = (
        {name: frame(tables[name]).astype(float) for name in tables}
        for tables in (real, exported)
    )
    expected_rules = find_number_rules(real["invoices"]) | find_number_rules(
        real["ranges"]
    )
    assert {
        "net = units * price",
        "total = net + freight",
        "paid <= total",
        "low <= close",
    } <= expected_rules
    assert {rule.label for rule in pipeline.model().number_rules} == expected_rules
    assert len(report) == len(expected_rules) and all(
        rule["rows"] and not rule["broken"] for rule in report
    )
    for name, real_pdf in real.items():
        assert find_number_rules(real_pdf) <= find_number_rules(synthetic[name])
        for column in real_pdf:
            assert (
                abs(
                    real_pdf[column].isna().mean()
                    - synthetic[name][column].isna().mean()
                )
                < 0.03
            ), column
            assert (
                ks_distance(real_pdf[column].dropna(), synthetic[name][column].dropna())
                < 0.04
            ), column
    for spread_fn in (
        lambda pdf: pdf.high / pdf.low,
        lambda pdf: pdf["up.to"] - pdf["from"],
    ):
        assert (
            ks_distance(spread_fn(real["ranges"]), spread_fn(synthetic["ranges"]))
            < 0.06
        )
