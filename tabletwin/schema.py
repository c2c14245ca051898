"""Relational schema model: tables, primary keys and foreign key links."""

from __future__ import annotations

import graphlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tabletwin.functions.values import get_column_role

Tables = dict[str, DataFrame]
# A column name, or a tuple of column names for a composite key.
Key = str | tuple[str, ...]

LINK_SCHEMA = (
    "child_table string, child_key string, parent_table string, parent_key string"
)


def key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else key


def key_column_name(key: Key) -> str:
    """Return the key's column name, or a combined name such as '(order, line)' for a composite key."""
    return key if isinstance(key, str) else f"({', '.join(key)})"


class Link(NamedTuple):
    """A foreign key: one or more columns of the child table that reference rows of the parent table."""

    child_table: str
    child_key: Key
    parent_table: str
    parent_key: Key

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Link:
        return cls(
            *(
                tuple(data[field]) if isinstance(data[field], list) else data[field]
                for field in cls._fields
            )
        )

    @property
    def child_columns(self) -> tuple[str, ...]:
        return key_columns(self.child_key)

    @property
    def parent_columns(self) -> tuple[str, ...]:
        return key_columns(self.parent_key)

    @property
    def joined(self) -> Link:
        """This link with each composite key replaced by its combined column name."""
        return self._replace(
            child_key=key_column_name(self.child_key),
            parent_key=key_column_name(self.parent_key),
        )

    @property
    def child(self) -> str:
        return f"{self.child_table}.{key_column_name(self.child_key)}"

    @property
    def parent(self) -> str:
        return f"{self.parent_table}.{key_column_name(self.parent_key)}"

    @property
    def label(self) -> str:
        return f"{self.child} -> {self.parent}"


class LinkCycleError(ValueError):
    """Raised when the links form a cycle, so the tables have no valid generation order."""


class Lineage(NamedTuple):
    """A table's position in the foreign key graph. ``depth`` is None in or downstream of a cycle."""

    table_name: str
    parent_tables: int
    ancestors: int
    on_cycle: bool
    depth: int | None


def _parents(tables: Iterable[str], links: Sequence[Link]) -> dict[str, set[str]]:
    return {
        table: {link.parent_table for link in links if link.child_table == table}
        for table in tables
    }


def levels(tables: Iterable[str], links: Sequence[Link]) -> list[list[str]]:
    """Group the tables by depth, parents first. Raises :class:`LinkCycleError` if the links form a cycle."""
    sorter = graphlib.TopologicalSorter(
        {table: sorted(parents) for table, parents in _parents(tables, links).items()}
    )
    try:
        sorter.prepare()
    except graphlib.CycleError as error:
        raise LinkCycleError(
            "The links form a cycle: " + " -> ".join(reversed(error.args[1]))
        ) from None
    table_levels = []
    while sorter.is_active():
        table_levels.append(sorted(sorter.get_ready()))
        sorter.done(*table_levels[-1])
    return table_levels


def compute_lineage(tables: Iterable[str], links: Sequence[Link]) -> list[Lineage]:
    """Compute the lineage of each table. Unlike :func:`levels`, this accepts cycles."""
    parents = _parents(tables, links)
    ancestors = {table: set(parent_tables) for table, parent_tables in parents.items()}
    for intermediate in parents:
        for reachable in ancestors.values():
            if intermediate in reachable:
                reachable |= ancestors[intermediate]
    cyclic = {table for table in parents if table in ancestors[table]}
    orderable = [table for table in parents if not ancestors[table] & cyclic]
    depths = {
        table: depth
        for depth, level in enumerate(levels(orderable, links))
        for table in level
    }
    return [
        Lineage(
            table,
            len(parents[table]),
            len(ancestors[table] - {table}),
            table in cyclic,
            depths.get(table),
        )
        for table in parents
    ]


@dataclass(frozen=True)
class RelationalSchema:
    """A confirmed relational schema. A table's first link determines its generated row count.

    ``also_unique`` lists additional unique columns as ``(table, column)`` pairs.
    """

    tables: dict[str, StructType]
    primary_keys: dict[str, tuple[str, ...]]
    links: tuple[Link, ...]
    also_unique: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        column_refs = [
            *self.also_unique,
            *(
                (table, column)
                for table, key in self.primary_keys.items()
                for column in key
            ),
        ]
        for link in self.links:
            if len(link.child_columns) != len(link.parent_columns):
                raise ValueError(
                    f"Both ends of a link need the same number of columns: {link.label}"
                )
            column_refs += [(link.child_table, column) for column in link.child_columns]
            column_refs += [
                (link.parent_table, column) for column in link.parent_columns
            ]
        for table, column in column_refs:
            if table not in self.tables or column not in self.tables[table].names:
                raise ValueError(
                    f"The keys and links name an unknown column: {table}.{column}"
                )

    @classmethod
    def declare(
        cls,
        tables: Tables,
        primary_keys: Mapping[str, Sequence[str]] | None = None,
        links: Iterable[Link] = (),
    ) -> RelationalSchema:
        """Build the schema of ``tables`` from the given keys and links. Unlisted tables have no primary key."""
        keys = {table: () for table in tables} | {
            table: tuple(key) for table, key in (primary_keys or {}).items()
        }
        return cls(
            {table: df.schema for table, df in tables.items()},
            keys,
            tuple(dict.fromkeys(links)),
        )

    def links_from(self, child_table: str) -> list[Link]:
        return [link for link in self.links if link.child_table == child_table]

    def links_to(self, parent_table: str) -> list[Link]:
        return [link for link in self.links if link.parent_table == parent_table]

    def referred_columns(self, table: str) -> set[str]:
        """Return the columns of ``table`` that are referenced by a foreign key or listed in ``also_unique``."""
        referenced = {
            column for link in self.links_to(table) for column in link.parent_columns
        }
        return referenced | {
            column for table_name, column in self.also_unique if table_name == table
        }

    def id_columns(self, table: str) -> list[str]:
        """Return the primary key, foreign key, referenced and unique columns of ``table``, in schema order."""
        ids = {*self.primary_keys[table], *self.referred_columns(table)}
        ids.update(
            column for link in self.links_from(table) for column in link.child_columns
        )
        return [column for column in self.tables[table].names if column in ids]

    def role(self, table: str, column: str) -> str:
        return (
            "id"
            if column in self.id_columns(table)
            else get_column_role(self.tables[table][column].dataType)
        )

    def levels(self) -> list[list[str]]:
        return levels(self.tables, self.links)

    def to_json(self) -> dict[str, Any]:
        tables = {
            table: {
                "primary_key": list(self.primary_keys[table]),
                "columns": [
                    {
                        "name": field.name,
                        "type": field.dataType.jsonValue(),
                        "role": self.role(table, field.name),
                    }
                    for field in struct
                ],
            }
            for table, struct in self.tables.items()
        }
        optional_fields = {"also_unique": self.also_unique} if self.also_unique else {}
        return {
            "tables": tables,
            "links": [link._asdict() for link in self.links],
            **optional_fields,
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> RelationalSchema:
        tables = data["tables"]
        return cls(
            {
                table: StructType([StructField.fromJson(c) for c in entry["columns"]])
                for table, entry in tables.items()
            },
            {table: tuple(entry["primary_key"]) for table, entry in tables.items()},
            tuple(map(Link.from_json, data["links"])),
            tuple(map(tuple, data.get("also_unique", ()))),
        )
