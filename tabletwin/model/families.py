"""The fitted number of children per parent, and handing out children accordingly."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.sql import double_array, long_array
from tabletwin.model import scores
from tabletwin.operators.expansion import join_intervals
from tabletwin.operators.ordering import (
    rank_by_share,
    permute_numbers,
    with_interval_indexes,
)
from tabletwin.operators.relationships import link_histogram
from tabletwin.runtime import get_session, create_local_df
from tabletwin.schema import Link, Tables

BANDS_PER_OCTAVE = 3
# An offset that no simple fraction of a row comes close to, so equal families round alike.
ROUNDING_OFFSET = 2**0.5 - 1


class NumberedRows(NamedTuple):
    """Rows whose column ``_row`` runs from 0 to ``count - 1``."""

    rows: DataFrame
    count: int

    def ranked(self, share: str, rank: str) -> NumberedRows:
        """With the column ``rank``, which counts from 0 in the order of the evenly spread ``share``."""
        return NumberedRows(
            rank_by_share(self.rows, share, "_row", self.count, rank), self.count
        )

    def shuffled(self, draws: RandomDraws, rank: str) -> NumberedRows:
        """With the column ``rank``, which counts from 0 in a random order. No row moves."""
        rows = self.rows.withColumn(rank, F.col("_row"))
        return NumberedRows(
            permute_numbers(rows, rank, self.count, draws.per(f"'{rank}'")), self.count
        )


@dataclass(frozen=True)
class Families:
    """One link's exact histogram of family sizes. Sizes that add up to n rows have fewer than sqrt(2n) values.

    For each of the ascending ``sizes``, ``parents`` counts the parent keys and ``children`` their child rows.
    ``subject`` picks the link's rows in the histogram of foreign-key values, orphans included, which has
    ``used_sizes`` rows that cover ``used_keys`` values.
    """

    sizes: list[int]
    parents: list[int]
    children: list[int]
    null_rows: int = 0
    orphan_rows: int = 0
    subject: int = 0
    used_keys: int = 0
    used_sizes: int = 0

    @classmethod
    def one_each(cls, children: int, parents: int) -> Families:
        """``children`` of the ``parents`` have one child and the others none."""
        keys = {
            size: count
            for size, count in enumerate([parents - children, children])
            if count
        }
        return cls(
            list(keys),
            list(keys.values()),
            [size * count for size, count in keys.items()],
        )

    @property
    def parent_keys(self) -> int:
        return sum(self.parents)

    @property
    def linked_rows(self) -> int:
        return sum(self.children)

    @property
    def child_rows(self) -> int:
        return self.linked_rows + self.null_rows + self.orphan_rows

    @property
    def mean_children(self) -> float:
        return self.linked_rows / max(1, self.parent_keys)

    @property
    def childless_share(self) -> float:
        return self.parents[0] / self.parent_keys if self.sizes[:1] == [0] else 0.0

    @property
    def later_siblings(self) -> int:
        """The children beyond the first of each family."""
        return sum(
            rows - keys
            for size, keys, rows in zip(self.sizes, self.parents, self.children)
            if size
        )

    @property
    def bands(self) -> np.ndarray:
        """For each size, the number of its band of similar sizes; only bands with a parent are numbered."""
        return np.unique(
            np.floor(BANDS_PER_OCTAVE * np.log2(np.add(self.sizes, 1))),
            return_inverse=True,
        )[1]

    @property
    def band_parents(self) -> np.ndarray:
        return np.bincount(self.bands, self.parents)

    def mean_inverse_size(self, less: int = 0) -> float:
        """The mean of ``1 / (size - less)`` over the parents with more than ``less`` children, or 1 without any."""
        excess = np.subtract(self.sizes, less)
        parents = np.array(self.parents)
        return (
            float(np.average(1 / excess[excess > 0], weights=parents[excess > 0]))
            if (excess > 0).any()
            else 1.0
        )

    def capped(self, limit: int) -> Families:
        """The same parents with at most ``limit`` children each."""
        return replace(
            self,
            children=[
                min(rows, limit * keys)
                for rows, keys in zip(self.children, self.parents)
            ],
        )

    def with_score(self, rows: DataFrame, size: str, band: str) -> DataFrame:
        """Replace the column ``size`` by its integer normal score, and add its ``band``."""
        lookups = {size: scores.integer_scores(self.parents), band: self.bands}
        found = {
            name: F.expr(f"int(get({long_array(values)}, {band}))")
            for name, values in lookups.items()
        }
        return with_interval_indexes(rows, {band: (self.sizes, size)}).withColumns(
            found
        )

    def draw_sizes(
        self, parents: DataFrame, histogram: DataFrame, draws: RandomDraws
    ) -> DataFrame:
        """Add ``_size``: the rows of a real foreign-key value, drawn with replacement, or 0 if there is none."""
        ticketed = parents.withColumn(
            "_ticket",
            F.expr(draws.integer("family size", 0, max(0, self.used_keys - 1))),
        )
        own = histogram.filter(f"subject = {self.subject}")
        sizes = own.selectExpr("children AS _size", "start AS _start", "keys AS _keys")
        drawn = join_intervals(
            ticketed,
            "_ticket",
            sizes,
            "_start",
            "_keys",
            total=self.used_keys,
            count=self.used_sizes,
            row_bytes=8,
        )
        return drawn.drop("_ticket").fillna(0, ["_size"])

    def allot(self, parents: NumberedRows, total: int) -> DataFrame:
        """Divide the numbers below ``total`` among the parents, as intervals ``_first`` and ``_size``.

        The higher a parent's ``_rank``, the larger its family. Sizes follow the real ones rank by rank instead of
        being drawn, so the one parent with a third of all children is neither missed nor doubled.
        """
        shape = self if self.linked_rows else Families.one_each(1, 1)
        per_real_parent = Fraction(max(1, parents.count), shape.parent_keys)
        per_real_child = Fraction(total, shape.linked_rows)
        # The real Lorenz curve, stretched to the new numbers: each size's first rank, first child and slope.
        ranks = [
            before * per_real_parent
            for before in itertools.accumulate(shape.parents[:-1], initial=0)
        ]
        firsts = [
            before * per_real_child
            for before in itertools.accumulate(shape.children[:-1], initial=0)
        ]
        slopes = [
            rows * per_real_child / (keys * per_real_parent)
            for rows, keys in zip(shape.children, shape.parents)
        ]

        def first_child(rank: str, size_class: str) -> str:
            start, first, slope = (
                f"{double_array(knots)}[{size_class}]"
                for knots in (ranks, firsts, slopes)
            )
            return f"least({total}, floor({first} + ({rank} - {start}) * {slope} + {ROUNDING_OFFSET}D))"

        return (
            with_interval_indexes(
                parents.rows, {"_own": (ranks, "_rank"), "_next": (ranks, "_rank + 1")}
            )
            .selectExpr("*", f"{first_child('_rank', '_own')} AS _first")
            .selectExpr(
                "* EXCEPT (_rank, _own, _next)",
                f"{first_child('_rank + 1', '_next')} - _first AS _size",
            )
        )


def fit_fanout_distributions(
    tables: Tables, links: Sequence[Link]
) -> tuple[dict[Link, Families], DataFrame]:
    """Fit all links in one shuffle. Also returns the histogram that :meth:`Families.draw_sizes` needs."""
    found = sorted(
        link_histogram(tables, links).collect(), key=lambda row: row.children
    )
    fitted, histogram = {}, []
    for subject, link in enumerate(links):
        own, used = [row for row in found if row.subject == subject], Counter()
        for row in own:
            used.update(
                {row.children: row["keys"]}
                if row.kind != "null" and row.children
                else {}
            )
        fitted[link] = _build_fanout_distribution(subject, own, used)
        starts = itertools.accumulate(used.values(), initial=0)
        histogram += [
            (subject, size, keys, start)
            for (size, keys), start in zip(used.items(), starts)
        ]
    return fitted, create_local_df(
        get_session(tables),
        histogram,
        "subject int, children bigint, keys bigint, start bigint",
    )


def _build_fanout_distribution(
    subject: int, histogram: list[Row], used: Counter[int]
) -> Families:
    linked = [row for row in histogram if row.kind == "parent"]
    return Families(
        sizes=[row.children for row in linked],
        parents=[row["keys"] for row in linked],
        children=[row.children * row["keys"] for row in linked],
        null_rows=sum(row.children for row in histogram if row.kind == "null"),
        orphan_rows=sum(
            row.children * row["keys"] for row in histogram if row.kind == "orphan"
        ),
        subject=subject,
        used_keys=used.total(),
        used_sizes=len(used),
    )


def assign_parents(
    children: NumberedRows,
    allotted: NumberedRows,
    total: int,
    draws: RandomDraws,
    row_bytes: int | None = None,
) -> DataFrame:
    """Give ``total`` randomly chosen children the columns of a parent, filling each allotted family exactly."""
    ticketed = children.shuffled(draws, "_ticket").rows
    parents = allotted.rows.drop("_row")
    sizes = {"total": total, "count": allotted.count, "row_bytes": row_bytes}
    return join_intervals(
        ticketed, "_ticket", parents, "_first", "_size", **sizes
    ).drop("_ticket")
