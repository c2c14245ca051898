"""Extract structures that copulas cannot model from the real tables, and restore them in the generated tables.

Copulas require single-column, acyclic links and columns whose values can be sampled individually. Anything else is
represented as a :class:`Structure`. Fitting a structure simplifies the real tables and their schema.
After generation, the structures are restored in reverse order.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame

from tabletwin.model.families import NumberedRows
from tabletwin.schema import Link, RelationalSchema, Tables


class GeneratedTables(NamedTuple):
    """The ``tables`` generated so far. ``real`` holds the real tables if the output must be checked against them."""

    tables: dict[str, NumberedRows]
    seed: int
    real: Tables | None


class Structure(Protocol):
    @property
    def table(self) -> str:
        """Name of the table in which this structure is restored."""

    def restore(self, generated: GeneratedTables) -> DataFrame:
        """Return the table's generated rows with the structure restored."""


class Reshaped(NamedTuple):
    """Real tables and their schema after extracting ``structures``."""

    tables: Tables
    schema: RelationalSchema
    structures: tuple[Structure, ...] = ()

    def rewritten(
        self,
        structures: Iterable[Structure],
        tables: Tables,
        primary_keys: Mapping[str, Sequence[str]] | None = None,
        links: Sequence[Link] | None = None,
    ) -> Reshaped:
        """Return a copy with ``structures`` added, tables and primary keys updated, and ``links`` replaced if given."""
        tables, schema = self.tables | tables, self.schema
        primary_keys = schema.primary_keys | dict(primary_keys or {})
        links = schema.links if links is None else links
        new_schema = dataclasses.replace(
            RelationalSchema.declare(tables, primary_keys, links),
            also_unique=schema.also_unique,
        )
        return Reshaped(tables, new_schema, (*self.structures, *structures))

    def unlinked(self, structure: Structure, link: Link, *columns: str) -> Reshaped:
        """Return a copy without ``link``, its foreign key and ``columns``. The referenced key stays unique."""
        updated_tables = {
            link.child_table: self.tables[link.child_table].drop(
                link.child_key, *columns
            )
        }
        reshaped = self.rewritten(
            [structure],
            updated_tables,
            links=[other for other in self.schema.links if other != link],
        )
        return reshaped.keeping_unique(link.parent_table, link.parent_key)

    def keeping_unique(self, table: str, column: str) -> Reshaped:
        unique_columns = (*self.schema.also_unique, (table, column))
        return self._replace(
            schema=dataclasses.replace(self.schema, also_unique=unique_columns)
        )

    def can_unlink(self, link: Link) -> bool:
        """Return whether the foreign key of ``link`` can be dropped without breaking a key or another link."""
        remaining_schema = dataclasses.replace(
            self.schema,
            links=tuple(other for other in self.schema.links if other != link),
        )
        return (
            link.child_key not in remaining_schema.id_columns(link.child_table)
            and link.child != link.parent
        )


def serialize_value(value: Any, dataframes: Tables) -> Any:
    """Convert records, tuples and lists to JSON values, adding DataFrames to ``dataframes`` to reference by name."""
    if isinstance(value, DataFrame):
        dataframes[name := f"structure_{len(dataframes)}"] = value
        return {"table": name}
    if dataclasses.is_dataclass(value) or hasattr(value, "_asdict"):
        fields = vars(value) if dataclasses.is_dataclass(value) else value._asdict()
        return {
            "kind": type(value).__name__,
            "fields": {
                name: serialize_value(v, dataframes) for name, v in fields.items()
            },
        }
    if isinstance(value, tuple):
        return {"tuple": serialize_value(list(value), dataframes)}
    if isinstance(value, list) and value and not isinstance(value[0], (int, float)):
        return [serialize_value(entry, dataframes) for entry in value]
    return value


def deserialize_value(
    serialized: Any, record_types: Mapping[str, type], dataframes: Tables
) -> Any:
    """Deserialize the output of :func:`serialize_value`, looking up record classes in ``record_types``."""
    if (
        isinstance(serialized, list)
        and serialized
        and not isinstance(serialized[0], (int, float))
    ):
        return [
            deserialize_value(entry, record_types, dataframes) for entry in serialized
        ]
    if not isinstance(serialized, dict):
        return serialized
    if "kind" in serialized:
        return record_types[serialized["kind"]](
            **{
                name: deserialize_value(v, record_types, dataframes)
                for name, v in serialized["fields"].items()
            }
        )
    return (
        dataframes[serialized["table"]]
        if "table" in serialized
        else tuple(deserialize_value(serialized["tuple"], record_types, dataframes))
    )
