"""Pipeline settings that, together with the input data and salt, determine a run's output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import StructType

from tabletwin.model.dataset import Method, Refinements, TiedColumns
from tabletwin.model.inheritance import InheritedColumns
from tabletwin.operators.discovery import Thresholds
from tabletwin.operators.masking import SALT_ENV_VAR
from tabletwin.schema import Link


@dataclass(frozen=True)
class Settings:
    """Settings for a pipeline run. Only ``work_dir`` is required; anything not declared is inferred.

    Attributes:
        work_dir: Directory for the staging tables, profile, schema, privacy rules, model and reports.
        input_dir: Directory containing the private CSV tables.
        output_dir: Output directory for the synthetic data. Defaults to ``synthetic`` under ``work_dir``.
        blanks_as_null: Whether to read empty fields in string columns as null.
        recover_quotes: Whether to limit the effect of an unclosed CSV quote to its own line. Slows down parsing.
        column_types: Explicit schemas for tables that should skip type inference.
        thresholds: Thresholds for key and link inference.
        primary_keys: Primary keys that override the inferred ones. An empty key means the table has none.
        links: Foreign key links that replace all inferred ones. A table's first link determines its row count.
        also_mask: Columns to mask in addition to the keys.
        mask_exposed: Whether to also mask all identifying text columns instead of only reporting them.
        compatible: Names of masked columns that use the legacy mask from earlier releases, or true for all.
        salt_variable: Name of the environment variable that holds the salt.
        method: 'hierarchical' conditions child rows on their parents; 'independent' doesn't.
        tied_columns: Column groups, per table, restricted to value combinations found in the real data.
        inherited_columns: Columns that a child inherits from its parent, keyed by 'table.foreign_key'.
        refinements: Additional properties to model: dependencies, rules, free text, time series and cycles.
        orphans_as_null: Whether to generate orphan rows with a null foreign key, even if no real key is null.
        scale: Size of the root tables (those without parents) relative to the real ones.
        seed: Random seed. The same seed generates the same rows.
    """

    work_dir: str
    input_dir: str | None = None
    output_dir: str | None = None
    blanks_as_null: bool = True
    column_types: Mapping[str, StructType] = field(default_factory=dict)
    thresholds: Thresholds = Thresholds()
    primary_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    links: Sequence[Link] | None = None
    also_mask: Mapping[str, Sequence[str]] = field(default_factory=dict)
    mask_exposed: bool = False
    compatible: bool | Sequence[str] = False
    salt_variable: str = SALT_ENV_VAR
    method: Method = "hierarchical"
    tied_columns: TiedColumns = field(default_factory=dict)
    inherited_columns: InheritedColumns = field(default_factory=dict)
    scale: float = 1.0
    seed: int = 42
    recover_quotes: bool = False
    refinements: Refinements = Refinements()
    orphans_as_null: bool = False

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> Settings:
        """Parse settings from JSON, with schemas as DDL strings and thresholds, refinements and links as objects."""
        parsed = dict(config)
        parsed["column_types"] = {
            table: StructType.fromDDL(ddl)
            for table, ddl in config.get("column_types", {}).items()
        }
        parsed["thresholds"] = Thresholds(**config.get("thresholds", {}))
        parsed["refinements"] = Refinements(**config.get("refinements", {}))
        if config.get("links") is not None:
            parsed["links"] = list(map(Link.from_json, config["links"]))
        return cls(**parsed)
