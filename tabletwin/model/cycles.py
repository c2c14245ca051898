"""Circular foreign keys, such as batches that each reference one of their own deals.

The smallest set of links that breaks all cycles is deferred, the tables are generated using the remaining links, and a
second pass populates the deferred foreign keys. A reference is a *round trip* if the remaining links lead from its
parent back to the referencing row. The second pass preserves the real round-trip rate and the fan-out of the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_text
from tabletwin.model.families import Families, NumberedRows, fit_fanout_distributions
from tabletwin.model.reshaping import GeneratedTables, Reshaped
from tabletwin.operators.expansion import join_intervals
from tabletwin.operators.ordering import rank_by_share
from tabletwin.operators.skew import lookup
from tabletwin.runtime import run_concurrently, for_each, materialize, get_session
from tabletwin.schema import Link, Tables, levels


def find_shortest_path(
    source: str, target: str, links: Sequence[Link]
) -> list[Link] | None:
    """Return the shortest child-to-parent path from table ``source`` to ``target``, or None if there is none."""
    paths = {source: []}
    for _ in links:
        paths = {
            x.parent_table: [*paths[x.child_table], x]
            for x in reversed(links)
            if x.child_table in paths
        } | paths
    return paths.get(target)


def find_cyclic_links(links: Sequence[Link]) -> list[Link]:
    return [
        link
        for link in links
        if find_shortest_path(link.parent_table, link.child_table, links) is not None
    ]


def find_feedback_links(links: Sequence[Link], costs: Mapping[Link, int]) -> list[Link]:
    """Return a minimum feedback arc set: the fewest links in ``costs`` that break all cycles, with ties broken by cost.

    Raises :class:`LinkCycleError` if a cycle contains no link from ``costs``.
    """
    tables = {
        table for link in links for table in (link.child_table, link.parent_table)
    }
    levels(sorted(tables), [link for link in links if link not in costs])
    for size in itertools.count():
        subsets = itertools.combinations(costs, size)
        feedback_sets = [
            subset
            for subset in subsets
            if not find_cyclic_links([x for x in links if x not in subset])
        ]
        if feedback_sets:
            return list(
                min(feedback_sets, key=lambda subset: sum(map(costs.get, subset)))
            )


def _resolve_owners(
    tables: Tables, link: Link, return_path: Sequence[Link]
) -> DataFrame:
    """Map each ``_parent`` key of ``link`` to the ``_owner`` key reached via ``return_path``, both as strings."""

    def build_key_mapping(
        table: str, key: str, foreign_key: str, key_alias: str, fk_alias: str
    ) -> DataFrame:
        df = tables[table]
        pairs_df = df.selectExpr(
            f"{as_text(df.schema[key])} AS {key_alias}",
            f"{as_text(df.schema[foreign_key])} AS {fk_alias}",
        )
        return pairs_df.dropna().groupBy(key_alias).agg(F.min(fk_alias).alias(fk_alias))

    owners_df = build_key_mapping(
        link.parent_table,
        link.parent_key,
        return_path[0].child_key,
        "_parent",
        "_owner",
    )
    for prev_link, next_link in itertools.pairwise(return_path):
        next_hop_df = build_key_mapping(
            prev_link.parent_table,
            prev_link.parent_key,
            next_link.child_key,
            "_owner",
            "_next",
        )
        owners_df = lookup(
            materialize(owners_df), next_hop_df, "_owner", "inner"
        ).selectExpr("_parent", "_next AS _owner")
    return owners_df


@dataclass(frozen=True)
class ClosingLink:
    """A link that is deferred to break a cycle.

    Of the real ``rows``, ``returning`` are round trips via ``way_back``. ``others`` models the fan-out of the rest.
    """

    link: Link
    way_back: list[Link]
    rows: int
    returning: int
    others: Families

    @property
    def table(self) -> str:
        return self.link.child_table

    def restore(self, generated: GeneratedTables) -> DataFrame:
        """Populate the deferred foreign key.

        Round-trip rows reference one of their own descendants. The remaining rows are allocated across the parents,
        starting with those not selected for a round trip.
        """
        link = self.link
        draws = RandomDraws(generated.seed, self.link.label, "_row")
        cycle_tables = dict.fromkeys(
            [link.child_table, *(hop.child_table for hop in self.way_back)]
        )
        spark = generated.tables[link.child_table].rows.sparkSession
        tables = for_each(
            spark, cycle_tables, lambda table: materialize(generated.tables[table].rows)
        )
        children, parents = (
            NumberedRows(tables[t], generated.tables[t].count)
            for t in (link.child_table, link.parent_table)
        )

        candidates = _resolve_owners(tables, link, self.way_back).groupBy("_owner")
        candidates = materialize(
            candidates.agg(
                F.expr(
                    f"min_by(_parent, {draws.per('_parent').bits('pick')}) AS _parent"
                )
            )
        )
        candidate_count = candidates.count()
        round_trip_count = min(
            candidate_count, self.returning * children.count // max(1, self.rows)
        )
        candidates = rank_by_share(
            candidates,
            draws.per("_owner").uniform("picker"),
            "_owner",
            candidate_count,
            "_turn",
        )
        key_field = parents.rows.schema[link.parent_key]
        parent_keys_df = parents.rows.selectExpr(
            "_row",
            f"{as_text(key_field)} AS _parent",
            f"{quoted(key_field.name)} AS _key",
        )
        parent_keys_df = materialize(
            parent_keys_df.join(
                candidates.filter(f"_turn < {round_trip_count}"), "_parent", "left"
            ).drop("_parent", "_turn")
        )

        owner_key = F.expr(as_text(children.rows.schema[self.way_back[-1].parent_key]))
        selected_df = parent_keys_df.filter("_owner IS NOT NULL").drop("_row")
        child_df = materialize(
            children.rows.withColumn("_owner", owner_key)
            .join(selected_df, "_owner", "left")
            .drop("_owner")
        )
        unassigned = NumberedRows(
            child_df.filter("_key IS NULL").drop("_key"),
            children.count - round_trip_count,
        )
        linked_count = (
            min(
                unassigned.count,
                self.others.linked_rows * children.count // max(1, self.rows),
            )
            if parents.count
            else 0
        )

        selected_rate = round_trip_count / max(1, parents.count)
        random_sql = draws.uniform("popularity")
        selected_first_sql = f"IF(_owner IS NULL, {selected_rate}D + {random_sql} * {1 - selected_rate}D, {random_sql} * {selected_rate}D)"
        ranked_parents, ranked_child_df = run_concurrently(
            spark,
            lambda: NumberedRows(parent_keys_df, parents.count).ranked(
                selected_first_sql, "_rank"
            ),
            lambda: unassigned.ranked(draws.uniform("ticket"), "_ticket").rows,
        )
        intervals_df = self.others.allot(ranked_parents, linked_count).drop(
            "_row", "_owner"
        )
        assigned_df = join_intervals(
            ranked_child_df,
            "_ticket",
            intervals_df,
            "_first",
            "_size",
            total=linked_count,
            count=parents.count,
        )
        result_df = child_df.filter("_key IS NOT NULL").unionByName(
            assigned_df.drop("_ticket")
        )
        return result_df.withColumnRenamed("_key", link.child_key)


def fit_closing_link(
    tables: Tables, link: Link, return_path: Sequence[Link]
) -> ClosingLink:
    """Fit the round-trip count and fan-out of a deferred link. Orphaned foreign keys are treated as null."""
    child_df = tables[link.child_table]
    key_columns = {"_parent": link.child_key, "_self": return_path[-1].parent_key}
    references_df = child_df.selectExpr(
        *(
            f"{as_text(child_df.schema[column])} AS {alias}"
            for alias, column in key_columns.items()
        )
    )
    resolved_df = lookup(
        references_df, _resolve_owners(tables, link, return_path), "_parent"
    )
    resolved_df = materialize(
        resolved_df.selectExpr("_parent", "coalesce(_owner = _self, false) AS returns")
    )
    fanout_tables = {
        "others": resolved_df.filter("NOT returns"),
        "parents": tables[link.parent_table],
    }
    fanout_link = Link("others", "_parent", "parents", link.parent_key)
    counts, (fanouts, _) = run_concurrently(
        child_df.sparkSession,
        resolved_df.selectExpr("count(*)", "count_if(returns)").first,
        lambda: fit_fanout_distributions(fanout_tables, [fanout_link]),
    )
    return ClosingLink(link, list(return_path), *counts, fanouts[fanout_link])


def without_cycles(dataset: Reshaped) -> Reshaped:
    """Defer the smallest set of links that breaks all cycles, preferring those with the fewest non-null references."""
    tables = dataset.tables
    links = dataset.schema.links
    candidate_links = [
        link for link in find_cyclic_links(links) if dataset.can_unlink(link)
    ]

    def count_references(link: Link) -> int:
        return (
            tables[link.child_table]
            .filter(f"{quoted(link.child_key)} IS NOT NULL")
            .count()
        )

    deferred_links = find_feedback_links(
        links,
        for_each(get_session(tables), reversed(candidate_links), count_references),
    )
    remaining_links = [link for link in links if link not in deferred_links]
    for link in deferred_links:
        return_path = find_shortest_path(
            link.parent_table, link.child_table, remaining_links
        )
        dataset = dataset.unlinked(fit_closing_link(tables, link, return_path), link)
    return dataset
