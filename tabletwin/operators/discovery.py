"""Schema discovery: infer primary and foreign keys and confirm them as a relational schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabletwin.operators import inclusion
from tabletwin.operators.composite_keys import find_composite_inclusions
from tabletwin.operators.counting import sketch_columns
from tabletwin.operators.keys import (
    MIN_UNIQUENESS,
    KeyCandidate,
    could_be_key,
    find_key_candidates,
    enumerate_candidates,
)
from tabletwin.operators.profiling import comparable_columns
from tabletwin.runtime import run_concurrently, for_each, get_session, create_local_df
from tabletwin.schema import LINK_SCHEMA, Link, RelationalSchema, Tables


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for inferring primary keys and foreign key links.

    If ``min_parent_coverage`` is set, a column links only to the parent with the highest coverage that meets it.
    ``composite_links`` also enables discovery of composite foreign keys.
    """

    pk_min_uniqueness: float = MIN_UNIQUENESS
    fk_match_threshold: float = inclusion.MIN_MATCH_RATIO
    max_composite_key_size: int = 2
    min_parent_coverage: float | None = None
    composite_links: bool = False


@dataclass(frozen=True)
class Profile:
    """Profiling results: table schemas, key candidates and inferred links with their match ratios."""

    tables: dict[str, StructType]
    candidates: list[KeyCandidate]
    links: dict[Link, float]

    def confirm(
        self,
        primary_keys: Mapping[str, Sequence[str]] | None = None,
        links: Sequence[Link] | None = None,
    ) -> RelationalSchema:
        """Build a schema from each table's first key candidate and all inferred links, with optional overrides.

        ``primary_keys`` overrides keys per table; ``links`` replaces all inferred links. Overrides apply even
        if the data contradicts them.
        """
        keys = {table: () for table in self.tables}
        keys |= {
            candidate.table: candidate.columns
            for rank, candidate in enumerate_candidates(self.candidates)
            if rank == 1
        }
        keys |= {table: tuple(key) for table, key in (primary_keys or {}).items()}
        return RelationalSchema(
            self.tables,
            keys,
            tuple(dict.fromkeys(self.links if links is None else links)),
        )

    def findings(self, spark: SparkSession) -> DataFrame:
        """Return the profile as a DataFrame with one row per column, key candidate and link."""
        rows: list[tuple] = [
            ("column", table, column, "", ordinal, None)
            for table, struct in self.tables.items()
            for ordinal, column in enumerate(struct.names, start=1)
        ]
        rows += [
            ("key", key.table, ",".join(key.columns), "", rank, None)
            for rank, key in enumerate_candidates(self.candidates)
        ]
        rows += [
            ("link", link.child_table, link.child_key, link.parent, None, ratio)
            for link, ratio in self.links.items()
        ]
        schema = "kind string, table_name string, column_names string, parent string, ordinal int, match_ratio double"
        return create_local_df(spark, rows, schema)

    def to_json(self) -> dict[str, Any]:
        return {
            "tables": {
                table: struct.jsonValue() for table, struct in self.tables.items()
            },
            "key_candidates": [candidate._asdict() for candidate in self.candidates],
            "links": [
                {**link._asdict(), "match_ratio": ratio}
                for link, ratio in self.links.items()
            ],
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Profile:
        return cls(
            {
                table: StructType.fromJson(struct)
                for table, struct in data["tables"].items()
            },
            [
                KeyCandidate(key["table"], tuple(key["columns"]), key["uniqueness"])
                for key in data["key_candidates"]
            ],
            {Link.from_json(link): link["match_ratio"] for link in data["links"]},
        )


def row_counts(tables: Tables) -> dict[str, int]:
    return for_each(get_session(tables), tables, lambda table: tables[table].count())


def discover_keys_and_inclusions(
    tables: Tables, min_uniqueness: float = MIN_UNIQUENESS, max_size: int = 1
) -> tuple[list[KeyCandidate], DataFrame]:
    """Return the key candidates and every column's inclusion ratio against each single-column candidate."""
    spark = get_session(tables)
    sketches = sketch_columns(tables, comparable_columns(tables))
    rows_per_table = {table: sketch.rows for (table, _), sketch in sketches.items()}
    # Measure inclusion against all possible keys so it can run concurrently with the exact uniqueness check.
    possible_keys = [
        column
        for column, sketch in sketches.items()
        if could_be_key([sketch], min_uniqueness)
    ]
    candidates, ratios = run_concurrently(
        spark,
        lambda: find_key_candidates(
            tables, min_uniqueness, max_size, sketches=sketches
        ),
        lambda: inclusion.inclusion_ratios(
            tables, possible_keys, rows_per_table
        ).collect(),
    )
    keys = {(candidate.table, *candidate.columns) for candidate in candidates}
    confirmed_ratios = [
        row for row in ratios if (row.parent_table, row.parent_key) in keys
    ]
    return candidates, create_local_df(
        spark, confirmed_ratios, f"{LINK_SCHEMA}, {inclusion.RATIO_SCHEMA}"
    )


def profile_dataset(tables: Tables, thresholds: Thresholds = Thresholds()) -> Profile:
    """Find the key candidates of every table and the links between tables, in column order."""
    candidates, ratios = discover_keys_and_inclusions(
        tables, thresholds.pk_min_uniqueness, thresholds.max_composite_key_size
    )
    if thresholds.min_parent_coverage is not None:
        ratios = inclusion.select_best_parents(
            ratios, thresholds.fk_match_threshold, thresholds.min_parent_coverage
        )
    link_rows = inclusion.infer_links(ratios, thresholds.fk_match_threshold).collect()
    ordinals = {
        column: ordinal for ordinal, column in enumerate(comparable_columns(tables))
    }
    link_rows.sort(
        key=lambda row: (
            ordinals[row.child_table, row.child_key],
            ordinals[row.parent_table, row.parent_key],
        )
    )
    links = {
        Link(*(row[field] for field in Link._fields)): row.match_ratio
        for row in link_rows
    }
    if thresholds.composite_links:
        composite_links = _discover_composite_links(
            tables, candidates, thresholds.fk_match_threshold
        )
        composite_columns = {
            (link.child_table, column)
            for link in composite_links
            for column in link.child_columns
        }
        links = {
            link: ratio
            for link, ratio in links.items()
            if composite_columns.isdisjoint([link[:2], link[2:]])
        } | composite_links
    return Profile(
        {table: df.schema for table, df in tables.items()}, candidates, links
    )


def _discover_composite_links(
    tables: Tables, candidates: Sequence[KeyCandidate], min_match_ratio: float
) -> dict[Link, float]:
    """Find links to minimal composite keys.

    If links are the reverse of each other or share a child column, keep the one with the highest match ratio.
    """
    keys = [(key.table, key.columns) for key in candidates]
    minimal_keys = [
        (table, key)
        for table, key in keys
        if key[1:] and not any(t == table and set(k) < set(key) for t, k in keys)
    ]
    matches = find_composite_inclusions(tables, minimal_keys, min_match_ratio)
    links = {}
    for link in sorted(
        matches, key=lambda link: (-matches[link].ratio, link.parent_table, link)
    ):
        linked_columns = {
            column
            for other in links
            if other.child_table == link.child_table
            for column in other.child_columns
        }
        is_new = (
            linked_columns.isdisjoint(link.child_columns)
            and Link(*link[2:], *link[:2]) not in links
        )
        if is_new and matches[link].ratio >= min_match_ratio:
            links[link] = round(matches[link].ratio, 4)
    return links
