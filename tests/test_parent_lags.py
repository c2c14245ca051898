"""Tests that synthetic data preserves the time lags between parent and child rows."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tabletwin.jobs import realism
from tabletwin.model.anchors import Anchor
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.schema import Link, RelationalSchema
from tests.support import (
    assert_referential_integrity,
    assert_similar_distributions,
    frame,
    ks_distance,
    read_pandas_table,
)
from tests.test_model import table


def lags_in_days(exceptions, items, matches):
    booked = items.dropna(subset="exception_id").merge(exceptions, on="exception_id")
    matched = matches.merge(items.drop_duplicates("item_id"), on="item_id")
    return [
        (booked.booked_at.dt.floor("D") - booked.created_date).dropna(),
        (matched.matched_date - matched.booked_at.dt.floor("D")).dropna(),
    ]


@pytest.mark.parametrize("folder", ["awkward_data_dir", "larger_data_dir"])
def test_job_preserves_lags_across_table_hierarchy(spark, request, folder):
    folder, columns_by_table = request.getfixturevalue(folder), realism.TIMELINE_COLUMNS
    timelines = frame(realism.generate_case_timelines(spark, folder))
    real = [
        read_pandas_table(folder, name)[columns]
        for name, columns in columns_by_table.items()
    ]
    synthetic = [
        timelines[timelines.table_name == name][columns]
        for name, columns in columns_by_table.items()
    ]
    for real_lags, synthetic_lags in zip(lags_in_days(*real), lags_in_days(*synthetic)):
        assert ks_distance(real_lags, synthetic_lags) <= 0.02 + 2.5 / math.sqrt(
            len(synthetic_lags)
        )
    real_out_of_order, synthetic_out_of_order = (
        (items.booked_at > items.received_at).any() for items in (real[1], synthetic[1])
    )
    assert real_out_of_order or not synthetic_out_of_order
    assert_similar_distributions(
        real[1],
        synthetic[1],
        ["booked_at", "received_at"],
        0.03 + 2.5 / math.sqrt(len(real[0])),
    )


@pytest.mark.thorough
def test_empty_tables_have_no_timelines(spark, empty_data_dir):
    assert realism.generate_case_timelines(spark, empty_data_dir).count() == 0


def test_preserves_visit_to_click_lags_with_hot_key(spark, configure):
    configure({"spark.tabletwin.hotKeyRows": "200"})
    rng = np.random.default_rng(1)
    num_visits = 1_000
    num_clicks = 6_000

    def sample_timestamps(count):
        return np.datetime64("1969-01-01", "us") + rng.integers(
            0, 700 * 86_400, count
        ).astype("m8[s]")

    visited_at = sample_timestamps(num_visits)
    visit_ids = np.where(
        rng.random(num_clicks) < 1 / 3, 0, rng.integers(0, num_visits, num_clicks)
    )
    clicked_at = visited_at[visit_ids] + rng.exponential(300e6, num_clicks).astype(
        "m8[us]"
    )
    real = {
        "pages": table(spark, page=range(50), published=sample_timestamps(50)),
        "visits": table(
            spark,
            visit=range(num_visits),
            at=pa.array(visited_at, mask=np.arange(num_visits) % 20 == 7),
        ),
        "clicks": table(
            spark,
            visit=visit_ids,
            page=rng.integers(0, 50, num_clicks),
            at=pa.array(clicked_at, mask=rng.random(num_clicks) < 0.1),
            **{"cached.at": sample_timestamps(num_clicks)},
        ),
    }
    links = [
        Link("clicks", "visit", "visits", "visit"),
        Link("clicks", "page", "pages", "page"),
    ]
    schema = RelationalSchema.declare(
        real, {"visits": ["visit"], "pages": ["page"]}, links
    )
    model = fit_dataset(real, schema, refinements=Refinements(parent_lags=True))
    (anchor,) = (
        structure for structure in model.structures if isinstance(structure, Anchor)
    )
    assert (anchor.link, anchor.columns, anchor.unit) == (links[0], ["at"], 1)
    generated = generate(model)
    assert generated["clicks"].dtypes == real["clicks"].dtypes
    real, synthetic = (
        {name: frame(df) for name, df in tables.items()} for tables in (real, generated)
    )
    assert_referential_integrity(synthetic, links, filled=True)
    assert len(synthetic["clicks"]) == num_clicks
    assert_similar_distributions(real["clicks"], synthetic["clicks"], ["cached.at"])
    joined = [
        tables["clicks"].merge(tables["visits"], on="visit")
        for tables in (real, synthetic)
    ]
    real_lags, synthetic_lags = (
        (pdf.at_x - pdf.at_y).dropna().dt.total_seconds() for pdf in joined
    )
    assert synthetic_lags.min() >= 0 and ks_distance(real_lags, synthetic_lags) < 0.05
    assert synthetic["clicks"]["at"].isna().mean() == pytest.approx(0.1, abs=0.02)
