"""Validate synthetic data for schema parity, referential integrity and cardinality similarity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabletwin.operators.relationships import link_histogram, size_summary
from tabletwin.runtime import run_concurrently, get_session, create_local_df
from tabletwin.schema import Link, Tables
from tabletwin.sources import files
from tabletwin.sources.csv_export import read_csv_folder

REPORT_FILE = "validation.json"
MARKDOWN_REPORT_FILE = "validation.md"


class SchemaParity(NamedTuple):
    subject: str
    missing_columns: list[str]
    extra_columns: list[str]


class ForeignKeyIntegrity(NamedTuple):
    subject: str
    orphan_rows: int


class CardinalitySimilarity(NamedTuple):
    """Mean and median child rows per non-null foreign key value, or 0 if there are no such values."""

    subject: str
    real_mean: float
    synthetic_mean: float
    real_median: float
    synthetic_median: float


SECTIONS = {
    "schema_parity": SchemaParity,
    "fk_integrity": ForeignKeyIntegrity,
    "cardinality_similarity": CardinalitySimilarity,
}
SIMILARITY_SCHEMA = "real_mean double, synthetic_mean double, real_median double, synthetic_median double"


@dataclass(frozen=True)
class ValidationReport:
    """Validation findings per table and link. Findings are informational and never fail a run."""

    schema_parity: list[SchemaParity]
    fk_integrity: list[ForeignKeyIntegrity]
    cardinality_similarity: list[CardinalitySimilarity]

    @property
    def schema_parity_ok(self) -> bool:
        return not any(
            entry.missing_columns or entry.extra_columns for entry in self.schema_parity
        )

    @property
    def orphan_rows(self) -> int:
        """Total orphan rows across all links. A row that is orphaned on two links counts twice."""
        return sum(entry.orphan_rows for entry in self.fk_integrity)

    def findings(self, spark: SparkSession) -> DataFrame:
        """Return one row per section and subject, with nulls for the fields of other sections."""
        fields = [
            *SchemaParity._fields,
            *ForeignKeyIntegrity._fields[1:],
            *CardinalitySimilarity._fields[1:],
        ]
        rows = [
            (section, *(_format_cell(entry._asdict().get(field)) for field in fields))
            for section in SECTIONS
            for entry in getattr(self, section)
        ]
        schema_ddl = "section string, subject string, missing_columns string, extra_columns string, orphan_rows bigint"
        return create_local_df(spark, rows, f"{schema_ddl}, {SIMILARITY_SCHEMA}")

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per link, each including the overall schema parity result and total orphan count."""
        rows = [
            (*entry, self.schema_parity_ok, self.orphan_rows)
            for entry in self.cardinality_similarity
        ]
        schema_ddl = f"relationship string, {SIMILARITY_SCHEMA}, schema_parity_ok boolean, fk_orphan_rows bigint"
        return create_local_df(spark, rows, schema_ddl)

    def to_markdown(self) -> str:
        parity_status = "match" if self.schema_parity_ok else "differ"
        lines = [
            "# Look-alike check",
            "",
            f"Columns {parity_status}; {self.orphan_rows} orphan rows.",
        ]
        for section, entry_type in SECTIONS.items():
            cells = [
                [
                    f"{v:.4f}" if isinstance(v, float) else str(_format_cell(v))
                    for v in e
                ]
                for e in getattr(self, section)
            ]
            table = [entry_type._fields, ["---"] * len(entry_type._fields), *cells]
            lines += [
                "",
                f"## {section}",
                "",
                *(f"| {' | '.join(row)} |" for row in table),
            ]
        return "\n".join(lines) + "\n"

    def save(self, spark: SparkSession, report_dir: str) -> None:
        sections = {
            section: [entry._asdict() for entry in getattr(self, section)]
            for section in SECTIONS
        }
        files.write_json(spark, files.join(report_dir, REPORT_FILE), sections)
        files.write_text(
            spark, files.join(report_dir, MARKDOWN_REPORT_FILE), self.to_markdown()
        )

    @classmethod
    def load(cls, spark: SparkSession, report_dir: str) -> ValidationReport:
        sections = files.read_json(spark, files.join(report_dir, REPORT_FILE))
        return cls(
            **{
                section: [entry_type(**entry) for entry in sections[section]]
                for section, entry_type in SECTIONS.items()
            }
        )


def _format_cell(value: Any) -> Any:
    return ",".join(value) if isinstance(value, list) else value


def validate(
    real: Tables, synthetic: Tables | str, links: Sequence[Link]
) -> ValidationReport:
    """Validate synthetic data, given as tables or a CSV directory, against the real tables with the same names.

    A table or key column missing from the synthetic data is reported as a finding and treated as having no values.
    """
    spark = get_session(real)
    synthetic_tables = (
        read_csv_folder(spark, synthetic) if isinstance(synthetic, str) else synthetic
    )
    schema_parity, padded_tables = [], {}
    for table, real_df in real.items():
        synthetic_df = synthetic_tables.get(table, spark.range(0).select())
        missing_columns = [
            column for column in real_df.columns if column not in synthetic_df.columns
        ]
        schema_parity.append(
            SchemaParity(
                table,
                missing_columns,
                [
                    column
                    for column in synthetic_df.columns
                    if column not in real_df.columns
                ],
            )
        )
        padded_tables[table] = synthetic_df.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )
    real_metrics, synthetic_metrics = run_concurrently(
        spark,
        lambda: _compute_link_metrics(real, links),
        lambda: _compute_link_metrics(padded_tables, links),
    )
    return ValidationReport(
        schema_parity,
        [
            ForeignKeyIntegrity(link.label, synthetic_row.orphan_rows)
            for link, synthetic_row in zip(links, synthetic_metrics)
        ],
        [
            CardinalitySimilarity(
                link.label,
                real_row.mean_children,
                synthetic_row.mean_children,
                real_row.median_children,
                synthetic_row.median_children,
            )
            for link, real_row, synthetic_row in zip(
                links, real_metrics, synthetic_metrics
            )
        ],
    )


def _compute_link_metrics(tables: Tables, links: Sequence[Link]) -> list[Row]:
    child_histogram_df = link_histogram(tables, links).filter(
        "kind != 'null' AND children > 0"
    )
    orphan_rows = F.expr("sum(IF(kind = 'orphan', keys * children, 0)) AS orphan_rows")
    metrics_by_index = {
        row.subject: row
        for row in size_summary(child_histogram_df, orphan_rows).collect()
    }
    default_metrics = Row(mean_children=0.0, median_children=0.0, orphan_rows=0)
    return [
        metrics_by_index.get(link_index, default_metrics)
        for link_index in range(len(links))
    ]
