"""Tests for composite, self-referencing and cyclic foreign keys, and for groups that span multiple parents."""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tabletwin.jobs import datasets, dealing, realism
from tabletwin.model.cycles import find_feedback_links
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.operators.ancestry import compute_ancestry
from tabletwin.operators.composite_keys import find_composite_inclusions
from tabletwin.operators.discovery import Thresholds
from tabletwin.operators.validation import validate
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.schema import Link, LinkCycleError, RelationalSchema
from tests.support import (
    assert_referential_integrity,
    assert_similar_distributions,
    assert_same_rows,
    normalize_missing,
    frame,
    ks_distance,
    read_pandas_table,
    tuples,
)
from tests.test_model import table


def extract_keys(pdf, columns):
    return pd.Series(
        list(pdf[list(columns)].dropna().itertuples(index=False, name=None)),
        dtype=object,
    )


def count_children_per_parent(tables, link):
    child_counts = Counter(extract_keys(tables[link.child_table], link.child_columns))
    return [
        child_counts[key]
        for key in set(extract_keys(tables[link.parent_table], link.parent_columns))
    ]


def assert_similar_fanout(real, synthetic, link, tolerance):
    parents = synthetic[link.parent_table]
    children = synthetic[link.child_table]
    assert len(set(extract_keys(parents, link.parent_columns))) == len(
        parents
    ), link.label
    assert (
        sum(count_children_per_parent(synthetic, link))
        == children[list(link.child_columns)].notna().any(axis=1).sum()
    ), link.label
    assert (
        ks_distance(
            count_children_per_parent(real, link),
            count_children_per_parent(synthetic, link),
        )
        <= tolerance
    ), link.label


def load_real_and_exported(folder, exported_pdf):
    synthetic = dict(list(exported_pdf.groupby("table_name")))
    return {
        name: normalize_missing(read_pandas_table(folder, name)) for name in synthetic
    }, synthetic


def compute_node_stats(parent_by_node):
    """Return (node, parent, depth, subtree size) per node, treating orphans and nodes on a cycle as roots."""

    def find_ancestors(node, parents):
        visited = {}
        while (node := parents[node]) in parents and node not in visited:
            visited[node] = None
        return visited

    valid_parents = {
        n: (
            parent
            if parent in parent_by_node and n not in find_ancestors(n, parent_by_node)
            else None
        )
        for n, parent in parent_by_node.items()
    }
    ancestors = {node: find_ancestors(node, valid_parents) for node in valid_parents}
    descendant_counts = Counter(
        ancestor for chain in ancestors.values() for ancestor in chain
    )
    return [
        (node, parent, len(ancestors[node]), 1 + descendant_counts[node])
        for node, parent in valid_parents.items()
    ]


def test_three_column_inclusions_are_discovered_levelwise(spark):
    a, b, c = np.unique(
        np.random.default_rng(1).integers([0, 100, 200], [8, 108, 208], (150, 3)),
        axis=0,
    ).T
    tables = {
        "p": table(spark, a=a, b=b, c=c),
        "q": table(spark, z=c.astype(float), x=a, y=b, w=np.roll(c, 40)),
    }
    inclusions = find_composite_inclusions(
        tables, [("p", ("a", "b", "c"))], min_match_ratio=0.8
    )
    valid_link, spurious_link = (
        Link("q", ("x", "y", last_column), "p", ("a", "b", "c")) for last_column in "zw"
    )
    misaligned_keys = set(zip(a, b, np.roll(c, 40)))
    assert inclusions == {
        valid_link: (len(a), len(a)),
        spurious_link: (len(misaligned_keys), len(misaligned_keys & set(zip(a, b, c)))),
    }


def test_two_column_link_is_discovered_generated_masked_and_validated(spark, tmp_path):
    rng = np.random.default_rng(2)
    order = np.repeat(np.arange(1_000, 1_300), rng.integers(1, 6, 300))
    line = pd.Series(order).groupby(order).cumcount().to_numpy()
    shipped_idx = rng.integers(0, len(order), 1_500)
    tables = {
        "orders": table(spark, id=range(1_000, 1_300)),
        "lines": table(spark, order=order, line=line),
        "parcels": table(
            spark,
            id=[f"P{n:05d}" for n in range(1_500)],
            no=line[shipped_idx],
            of=order[shipped_idx],
        ),
    }
    synthesis = Synthesis(
        spark,
        Settings(str(tmp_path), thresholds=Thresholds(composite_links=True), scale=2),
        tables,
    )
    report = synthesis.run()
    link = Link("parcels", ("of", "no"), "lines", ("order", "line"))
    assert (
        synthesis.schema().links == (Link("lines", "order", "orders", "id"), link)
        and report.orphan_rows == 0
    )
    real, synthetic = (
        {name: frame(df) for name, df in dataset.items()}
        for dataset in (tables, synthesis.synthetic_tables())
    )
    assert_similar_fanout(real, synthetic, link, tolerance=0.001)
    mismatched = {
        "lines": table(spark, order=[1, 2], line=[1, 2]),
        "parcels": table(spark, of=[1, 1, 1], no=[1, 2, None]),
    }
    assert validate(mismatched, mismatched, [link]).fk_integrity == [
        ("parcels.(of, no) -> lines.(order, line)", 1)
    ]


def test_primary_key_can_contain_composite_link_but_links_cannot_share_a_column(spark):
    order = np.repeat(np.arange(50), 3)
    line = np.tile(np.arange(3), 50)
    tables = {
        "orders": table(spark, id=range(50)),
        "lines": table(spark, order=order, line=line),
        "parts": table(
            spark, order=order.repeat(2), line=line.repeat(2), part=[0, 1] * 150
        ),
    }
    primary_keys = {name: tables[name].columns for name in tables}
    links = [Link(child, "order", "orders", "id") for child in ("lines", "parts")]
    links.append(Link("parts", ("order", "line"), "lines", ("order", "line")))
    generated_dfs = generate(
        fit_dataset(tables, RelationalSchema.declare(tables, primary_keys, links))
    )
    synthetic = {name: frame(df) for name, df in generated_dfs.items()}
    assert_referential_integrity(synthetic, links[:2], filled=True)
    assert (
        set(count_children_per_parent(synthetic, links[2])) == {2}
        and not synthetic["parts"].duplicated().any()
    )
    with pytest.raises(ValueError, match="parts.line -> orders.id uses a column"):
        fit_dataset(
            tables,
            RelationalSchema.declare(
                tables, primary_keys, [*links, Link("parts", "line", "orders", "id")]
            ),
        )


def test_every_exported_deal_references_an_exported_fixing(spark, awkward_data_dir):
    real, synthetic = load_real_and_exported(
        awkward_data_dir,
        frame(dealing.synthesize_composite_links(spark, awkward_data_dir)),
    )
    assert_similar_fanout(real, synthetic, datasets.DEAL_FIXING, tolerance=0.001)
    fixings = (
        real["desk_fixings"]
        .dropna(subset="fix_date")
        .drop_duplicates(["series_id", "fix_date"])
    )
    assert sorted(synthetic["desk_fixings"].series_id.value_counts()) == sorted(
        fixings.series_id.value_counts()
    )
    assert (
        synthetic["desk_fixings"].fix_date.nunique()
        <= (fixings.fix_date.max() - fixings.fix_date.min()).days + 1
    )
    assert not synthetic["desk_fixings"].fix_date.isin(fixings.fix_date).any()
    assert_similar_distributions(
        fixings,
        synthetic["desk_fixings"],
        ["rate"],
        0.08 + 2 / math.sqrt(fixings.series_id.nunique()),
    )
    assert_similar_distributions(
        real["desk_deals"], synthetic["desk_deals"], ["notional"]
    )
    assert synthetic["desk_deals"].deal_id.nunique() == len(real["desk_deals"])


def test_depths_and_subtree_sizes_match_brute_force_with_cycles_and_a_long_chain(spark):
    parent_by_node = {n: n - 1 for n in range(700)} | {
        1_000: 1_000,
        1_001: 1_000,
        1_002: None,
        1_003: 5_000,
    }
    parent_by_node |= {2_000 + n: 2_000 + (n + 1) % 3 for n in range(3)} | {
        2_003 + n: 2_002 + n for n in range(5)
    }
    parent_by_node |= dict.fromkeys(range(3_000, 3_400), 5)
    df = table(
        spark, id=[*parent_by_node, 7, None], up=[*parent_by_node.values(), 600, 1]
    )
    assert_same_rows(
        compute_ancestry(df, "id", "up"), compute_node_stats(parent_by_node)
    )


def compute_forest_stats(deals):
    nodes = pd.DataFrame(
        compute_node_stats(dict(zip(deals.deal_id, deals.rolled_from))),
        columns=["node", "up", "depth", "deals"],
    )
    deal_type_by_id = dict(zip(deals.deal_id, deals.deal_type.astype(str)))
    child_counts = nodes.node.map(nodes.up.value_counts()).fillna(0)
    proportions = deals.deal_type.astype(str).value_counts(normalize=True).to_dict()
    proportions["like its parent"] = (
        nodes.node.map(deal_type_by_id) == nodes.up.map(deal_type_by_id)
    ).mean()
    return (
        nodes,
        [nodes.depth, child_counts, nodes.deals[nodes.depth == 0]],
        proportions,
    )


def test_self_referencing_job_preserves_tree_shapes(spark, larger_data_dir):
    synthetic = frame(dealing.generate_self_referencing_table(spark, larger_data_dir))
    _, expected, expected_proportions = compute_forest_stats(
        read_pandas_table(larger_data_dir, "desk_deals")
    )
    nodes, actual, actual_proportions = compute_forest_stats(synthetic)
    assert (
        synthetic.deal_id.is_unique
        and nodes.up.equals(synthetic.rolled_from)
        and (nodes.depth == synthetic.depth).all()
    )
    assert len(actual[2]) == 2 * len(expected[2]) and set(actual[0]) == set(expected[0])
    assert max(
        map(ks_distance, expected, actual)
    ) < 0.02 and actual_proportions == pytest.approx(expected_proportions, abs=0.01)


def test_skewed_parent_is_preserved_at_fractional_scale(spark):
    rng = np.random.default_rng(3)
    ids = np.arange(3_000)
    parent_ids = np.where(
        ids % 3 == 1,
        0,
        np.where(rng.random(3_000) < 0.4, -1, ids - rng.integers(1, 9, 3_000)),
    )
    tables = {
        "t": table(
            spark,
            id=[f"K{n:04d}" for n in ids],
            up=[f"K{n:04d}" if n >= 0 else None for n in parent_ids],
        )
    }
    schema = RelationalSchema.declare(tables, {}, [Link("t", "up", "t", "id")])
    generated_rows = tuples(generate(fit_dataset(tables, schema), scale=1.3)["t"])
    real_stats = compute_node_stats(dict(tuples(tables["t"])))
    synthetic_stats = compute_node_stats(dict(generated_rows))
    assert [node[:2] for node in synthetic_stats] == generated_rows and len(
        synthetic_stats
    ) == 3_900
    assert max(Counter(parent for _, parent in generated_rows if parent).values()) > 600
    assert (
        ks_distance(
            *(
                [depth for _, _, depth, _ in stats]
                for stats in (real_stats, synthetic_stats)
            )
        )
        < 0.005
    )


def test_feedback_links_break_cycles_with_minimum_count_and_cost():
    ab, bc, ca, ba, cd = (
        Link(child, parent, parent, "id")
        for child, parent in ["ab", "bc", "ca", "ba", "cd"]
    )
    assert find_feedback_links([ab, bc, ca, ba, cd], {ab: 9, bc: 1, ca: 1, ba: 1}) == [
        ab
    ]
    assert find_feedback_links([ab, bc, ca, ba, cd], {bc: 2, ca: 1, ba: 1}) == [ca, ba]
    assert find_feedback_links([ab, cd], {}) == []
    with pytest.raises(LinkCycleError, match="a -> b -> a"):
        find_feedback_links([ab, bc, ca, ba], {ca: 1})


def same_batch_control_ratio(tables):
    batches = tables["desk_batches"]
    deals = tables["desk_deals"].drop_duplicates("deal_id")
    return (
        batches.control_deal_id.map(deals.set_index("deal_id").batch_id)
        == batches.batch_id
    ).mean()


def test_mutually_referencing_tables_are_exported_without_orphans(
    spark, larger_data_dir, tmp_path
):
    exported_pdf = frame(
        dealing.synthesize_cyclic_links(spark, larger_data_dir, str(tmp_path))
    )
    real, synthetic = load_real_and_exported(larger_data_dir, exported_pdf)
    for link in (datasets.DEAL_BATCH, datasets.BATCH_CONTROL_DEAL):
        assert_similar_fanout(real, synthetic, link, tolerance=0.01)
    assert [len(synthetic[name]) for name in real] == [len(real[name]) for name in real]
    assert same_batch_control_ratio(synthetic) == pytest.approx(
        same_batch_control_ratio(real), abs=0.01
    )
    assert_similar_distributions(
        real["desk_deals"], synthetic["desk_deals"], ["deal_type", "notional"]
    )
    report = json.loads((tmp_path / "reports" / "validation.json").read_text())
    assert [entry["orphan_rows"] for entry in report["fk_integrity"]] == [0, 0]


def test_circular_reference_across_multiple_tables_is_preserved(spark):
    tables = {
        "firms": table(
            spark,
            id=range(100),
            boss=[20 * n if n % 4 else 1_999 - n for n in range(100)],
        ),
        "teams": table(spark, id=range(400), firm=np.arange(400) // 4),
        "staff": table(spark, id=range(2_000), team=np.arange(2_000) // 5),
    }
    links = [
        Link(*spec.split(), "id")
        for spec in ("firms boss staff", "teams firm firms", "staff team teams")
    ]
    model = fit_dataset(
        tables,
        RelationalSchema.declare(tables, {}, links),
        refinements=Refinements(break_cycles=True),
    )
    synthetic = {name: frame(df) for name, df in generate(model, scale=3).items()}
    assert_referential_integrity(synthetic, links, filled=True)
    firms, teams, staff = (pdf.set_index("id") for pdf in synthetic.values())
    assert (
        firms.boss.map(staff.team).map(teams.firm) == firms.index
    ).mean() == pytest.approx(0.75, abs=0.02)


def test_single_export_preserves_all_link_types(spark, data_dir):
    real, synthetic = load_real_and_exported(
        data_dir, frame(dealing.synthesize_dealing_desk(spark, data_dir))
    )
    for link in datasets.TRADING_LINKS:
        assert_similar_fanout(real, synthetic, link, tolerance=0.04)
    assert not (
        synthetic["desk_deals"].traded_on > synthetic["desk_deals"].settled_on
    ).any()
    assert same_batch_control_ratio(synthetic) == pytest.approx(
        same_batch_control_ratio(real), abs=0.05
    )


def compute_group_stats(items):
    matched = items.dropna(subset="match_id").astype({"match_type": str})
    groups = matched.groupby("match_id")
    exact_stats = [
        items.exception_id.value_counts(),
        groups.size(),
        groups.match_type.nunique(),
        matched.match_type,
    ]
    return list(map(sorted, exact_stats)), groups.exception_id.nunique()


@pytest.mark.parametrize(
    "folder",
    ["awkward_data_dir", pytest.param("larger_data_dir", marks=pytest.mark.thorough)],
)
def test_match_groups_preserve_sizes_types_and_spans(spark, request, folder):
    folder = request.getfixturevalue(folder)
    items = read_pandas_table(folder, "recon_items")
    matches = read_pandas_table(folder, "recon_matches")

    def get_min_per_item(pdf, column):
        return pdf.dropna(subset=column).groupby("item_id")[column].min()

    real = (
        get_min_per_item(items, "exception_id")
        .to_frame()
        .join([get_min_per_item(matches, c) for c in ("match_id", "match_type")])
    )
    synthetic = frame(realism.generate_match_groups(spark, folder))
    (expected, expected_spans), (actual, actual_spans) = compute_group_stats(
        real.replace({np.nan: None})
    ), compute_group_stats(synthetic)
    assert actual == expected and ks_distance(expected_spans, actual_spans) < 0.02
    assert (
        synthetic.item_id.is_unique
        and synthetic.match_type[synthetic.match_id.isna()].isna().all()
    )
    assert (
        not synthetic.iloc[:, :3]
        .stack()
        .isin({*items.item_id, *items.exception_id, *matches.match_id})
        .any()
    )
