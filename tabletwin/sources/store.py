"""A Parquet table store with atomic multi-table commits, for staging areas, saved models and streaming outputs.

Every write goes to a new folder, and a versioned manifest then lists the folders that make up each table.
Readers always see a consistent snapshot, and a failed write never leaves a table partially replaced.
Nothing is deleted; :meth:`TableStore.unused_folders` lists the folders a retention job may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabletwin.runtime import for_each
from tabletwin.schema import Tables
from tabletwin.sources import files

MANIFESTS_FOLDER = "_manifests"
MAX_PARTS = 16


class Part(NamedTuple):
    """One data folder of a table. ``level`` is the number of times its rows have been compacted."""

    folder: str
    schema: dict[str, Any]
    level: int = 0


class TableStore:
    """The tables and metadata (``notes``) of the latest manifest in ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        manifest_path = files.find_last_match(
            spark, files.join(root, MANIFESTS_FOLDER), "*.json"
        )
        manifest = (
            files.read_json(spark, manifest_path)
            if manifest_path
            else {"version": 0, "tables": {}, "notes": {}}
        )
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self.parts = {
            table: [Part(**part) for part in parts]
            for table, parts in manifest["tables"].items()
        }

    def read(self, table: str) -> DataFrame:
        if table not in self.parts:
            raise FileNotFoundError(f"{self.root} holds no table named {table}")
        return self.read_parts(self.parts[table])

    def read_all(self) -> Tables:
        return {table: self.read(table) for table in self.parts}

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        folders = [
            files.without_globbing(files.join(self.root, part.folder)) for part in parts
        ]
        return self.spark.read.schema(StructType.fromJson(parts[-1].schema)).parquet(
            *folders
        )

    def write(self, table: str, df: DataFrame) -> Part:
        """Write ``df`` as a new part, which becomes visible to readers once it is passed to :meth:`commit`."""
        folder = _new_part_folder_name(table)
        df.write.parquet(files.join(self.root, folder))
        return Part(folder, df.schema.jsonValue())

    def write_divided(
        self, table: str, df: DataFrame, by: str, schemas: Mapping[str, StructType]
    ) -> list[Part]:
        """Write ``df`` partitioned on ``by`` in one pass. Return one part per partition value, with its own schema."""
        folder = _new_part_folder_name(table)
        df.write.partitionBy(by).parquet(files.join(self.root, folder))
        parts = [
            Part(f"{folder}/{by}={value}", schema.jsonValue())
            for value, schema in schemas.items()
        ]
        for part in parts:
            files.make_folder(self.spark, files.join(self.root, part.folder))
        return parts

    def with_part(
        self, table: str, part: Part, compact: Callable[[DataFrame], DataFrame]
    ) -> list[Part]:
        """Return the table's parts plus ``part``, using ``compact`` to merge a level that exceeds ``MAX_PARTS``.

        Compaction is tiered: older, larger parts are skipped, so a row is rewritten a logarithmic number of times.
        """
        parts = [*self.parts.get(table, []), part]
        while (
            len(level_parts := [p for p in parts if p.level == parts[-1].level])
            > MAX_PARTS
        ):
            compacted = self.write(table, compact(self.read_parts(level_parts)))
            parts[-len(level_parts) :] = [
                compacted._replace(level=level_parts[0].level + 1)
            ]
        return parts

    def commit(
        self,
        parts: Mapping[str, Sequence[Part]],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically set the given tables' parts, dropping tables that have none. Other tables are unchanged."""
        tables = {
            table: list(table_parts)
            for table, table_parts in {**self.parts, **parts}.items()
            if table_parts
        }
        manifest = {
            "version": self.version + 1,
            "tables": {
                table: [part._asdict() for part in table_parts]
                for table, table_parts in tables.items()
            },
            "notes": self.notes | dict(notes or {}),
        }
        temp_path = files.join(self.root, MANIFESTS_FOLDER, f"{uuid.uuid4().hex}.draft")
        files.write_text(self.spark, temp_path, json.dumps(manifest))
        files.move(
            self.spark,
            temp_path,
            files.join(self.root, MANIFESTS_FOLDER, f"{manifest['version']:012d}.json"),
        )
        self.version, self.parts, self.notes = (
            manifest["version"],
            tables,
            manifest["notes"],
        )

    def replace(self, tables: Tables, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the data and schema of each given table."""
        self.commit(
            for_each(
                self.spark, tables, lambda table: [self.write(table, tables[table])]
            ),
            notes,
        )

    def unused_folders(self) -> list[str]:
        """Return the unreferenced folders left by replaced tables and failed writes."""
        referenced = {
            part.folder.split("/")[0] for parts in self.parts.values() for part in parts
        }
        folders = [
            name
            for name in files.list_names(self.spark, self.root)
            if re.fullmatch(r"\w+-[0-9a-f]{12}", name)
        ]
        return [
            files.join(self.root, name) for name in folders if name not in referenced
        ]


def _new_part_folder_name(table: str) -> str:
    sanitized_name = re.sub(r"[^A-Za-z0-9]+", "_", table).strip("_")[:80] or "table"
    return f"{sanitized_name}-{uuid.uuid4().hex[:12]}"
