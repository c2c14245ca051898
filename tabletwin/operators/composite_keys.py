"""Discover composite foreign keys with a level-wise inclusion dependency search (De Marchi, Lopes and Petit, 2002).

Inclusion of each column in a key column does not imply inclusion of the tuples, so the tuples must be counted. A
candidate is only counted if inclusion holds for all its subsets, and candidates of the same size share one shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.operators.inclusion import MIN_MATCH_RATIO, inclusion_ratios
from tabletwin.operators.melting import ColumnSet
from tabletwin.operators.relationships import with_composite_keys
from tabletwin.schema import Link, Tables


class TupleMatch(NamedTuple):
    """Counts of a child's distinct null-free ``tuples`` and of those ``matched`` by a parent row."""

    tuples: int
    matched: int

    @property
    def ratio(self) -> float:
        return self.matched / max(1, self.tuples)


def find_composite_inclusions(
    tables: Tables, keys: Sequence[ColumnSet], min_match_ratio: float = MIN_MATCH_RATIO
) -> dict[Link, TupleMatch]:
    """Return match counts for every candidate link to one of the composite ``keys``.

    A link is a candidate if all its proper subsets reach ``min_match_ratio``, even if the link itself does not.
    """
    if not keys:
        return {}
    key_columns = list(
        dict.fromkeys((table, column) for table, columns in keys for column in columns)
    )
    ratios = inclusion_ratios(tables, key_columns).filter(
        F.col("match_ratio") >= min_match_ratio
    )
    unary_links = sorted(
        Link(r.child_table, (r.child_key,), r.parent_table, (r.parent_key,))
        for r in ratios.collect()
    )
    valid_links, all_matches = unary_links, {}
    for size in range(2, 1 + max(len(columns) for _, columns in keys)):
        subsets = {
            (table, subset)
            for table, columns in keys
            for subset in itertools.combinations(columns, size)
        }
        matches = _count_tuple_matches(
            tables,
            [
                link
                for link in _extend_candidate_links(valid_links, unary_links)
                if link[2:] in subsets
            ],
        )
        valid_links = [
            link for link, match in matches.items() if match.ratio >= min_match_ratio
        ]
        all_matches |= matches
    return {link: match for link, match in all_matches.items() if link[2:] in keys}


def _extend_candidate_links(
    valid_links: Collection[Link], unary_links: Collection[Link]
) -> list[Link]:
    """Extend k-column links by one column, keeping candidates whose k-column subsets are all in ``valid_links``."""
    valid_set, candidates = set(valid_links), []
    for link, unary in itertools.product(valid_links, unary_links):
        same_tables = (link.child_table, link.parent_table) == (
            unary.child_table,
            unary.parent_table,
        )
        if same_tables and unary.child_key[0] not in link.child_key:
            child_key, parent_key = (
                link.child_key + unary.child_key,
                link.parent_key + unary.parent_key,
            )
            subsets = zip(
                *(
                    itertools.combinations(key, len(key) - 1)
                    for key in (child_key, parent_key)
                )
            )
            if all(
                link._replace(child_key=child, parent_key=parent) in valid_set
                for child, parent in subsets
            ):
                candidates.append(
                    link._replace(child_key=child_key, parent_key=parent_key)
                )
    return candidates


def _count_tuple_matches(
    tables: Tables, links: Sequence[Link]
) -> dict[Link, TupleMatch]:
    if not links:
        return {}
    joined_links = [link.joined for link in links]
    keys = list(
        dict.fromkeys(key for link in joined_links for key in (link[:2], link[2:]))
    )
    keyed_tables = with_composite_keys(tables, links)
    tuples = {
        t: keyed_tables[t].select(
            *(quoted(column) for table, column in keys if table == t)
        )
        for t in dict(keys)
    }
    ratios = inclusion_ratios(
        tuples, list(dict.fromkeys(link[2:] for link in joined_links))
    ).collect()
    matches = {
        Link(*row[:4]): TupleMatch(row.child_distinct, row.matched_distinct)
        for row in ratios
    }
    return {link: matches.get(link.joined, TupleMatch(0, 0)) for link in links}
