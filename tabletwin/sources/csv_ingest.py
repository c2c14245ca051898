"""Load a folder of CSV tables into typed staging tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import type_name
from tabletwin.runtime import (
    for_each,
    materialize,
    clone_session,
    create_local_df,
    union_all,
)
from tabletwin.schema import Tables
from tabletwin.sources import csv_types
from tabletwin.sources.csv_records import list_csv_tables, read_records
from tabletwin.sources.store import Part, TableStore

logger = logging.getLogger(__name__)

# File names can't contain a slash, so this suffix can't collide with a source table name.
REJECTED_SUFFIX = "/rejected"
# Accepted and rejected records are written together, with these two columns added to the source columns.
VERDICT = "tabletwin_verdict"
REJECTION = "tabletwin_rejection"
# Allowing more concurrent writers than there are verdict values avoids a sort by the partition column.
MAX_OPEN_FILES = 3
QUARANTINE_SCHEMA = "table_name string, file string, file_id bigint, record_no bigint, fields array<string>, reason string"


def get_first_header(records_df: DataFrame) -> list[str] | None:
    """Return the header of the first part file that has one, ordered by file ID and then by name."""
    header = (
        records_df.filter("record_no = 0")
        .orderBy("file_id", "file")
        .select("fields")
        .first()
    )
    return header["fields"] if header else None


def build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema. Empty and duplicate names, which Spark can't handle, get a position suffix."""
    names: dict[str, str] = {}
    for position, raw_name in enumerate(header, start=1):
        name = raw_name or f"column_{position}"
        while name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return StructType([StructField(name, StringType()) for name in names.values()])


def _compute_type_stats(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    return csv_types.compute_type_stats(
        csv_types.with_rejection_reason(records_df, build_string_schema(header)).filter(
            "reason IS NULL"
        )
    )


def _resolve_column_types(type_stats: Sequence[Any], num_columns: int) -> list[str]:
    positions = range(1, num_columns + 1)
    return [
        csv_types.resolve_column_type(
            [row.value_type for row in type_stats if row.column_no == n]
        )
        for n in positions
    ]


def infer_schema(records_df: DataFrame, header: Sequence[str]) -> StructType:
    """Infer each column's type from all of its values."""
    type_stats = (
        _compute_type_stats(records_df, header)
        .select("column_no", "value_type")
        .collect()
    )
    types = [
        csv_types.INFERRED_TYPES[name]
        for name in _resolve_column_types(type_stats, len(header))
    ]
    return StructType(
        [
            StructField(name, dtype)
            for name, dtype in zip(build_string_schema(header).names, types)
        ]
    )


def explain_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statistics behind each inferred type, to help find values that prevent a column from being typed."""
    paths = list_csv_tables(spark, folder)

    def explain_table(table: str) -> list[tuple]:
        records_df = read_records(spark, paths[table])
        header = get_first_header(records_df)
        type_stats = _compute_type_stats(records_df, header).collect() if header else []
        types = _resolve_column_types(type_stats, len(header or ()))
        return [(table, *row, types[row.column_no - 1]) for row in type_stats]

    return create_local_df(
        spark,
        [
            row
            for rows in for_each(spark, paths, explain_table).values()
            for row in rows
        ],
        "table_name string, column_no int, value_type string, value_count bigint, example string, column_type string",
    )


def _count_exprs(columns: Sequence[str], predicate: str) -> list[Column]:
    """Build aggregates over rows matching ``predicate``: the row count, then each column's non-null count."""
    conditions = [
        predicate,
        *(f"{predicate} AND {quoted(column)} IS NOT NULL" for column in columns),
    ]
    return [
        F.expr(f"count_if({condition}) AS count_{n}")
        for n, condition in enumerate(conditions)
    ]


def _build_table_summary(
    table: str, schema: StructType, header: Sequence[str], counts: Mapping[str, int]
) -> dict[str, Any]:
    row_count, *non_null_counts = (
        counts.get(f"count_{n}", 0) for n in range(len(schema) + 1)
    )
    column_stats = [
        {
            "name": name,
            "type": type_name(field.dataType),
            "nulls": row_count - count,
            "null_ratio": round(1 - count / row_count, 4) if row_count else None,
        }
        for name, field, count in zip(header, schema, non_null_counts)
    ]
    logger.info("Staged %s: %d rows, %d columns", table, row_count, len(column_stats))
    return {"rows": row_count, "columns": column_stats}


class Staged(NamedTuple):
    """A table that has been written but not yet committed."""

    rows: Part
    summary: dict[str, Any]
    rejected: Sequence[Part] = ()


class StagingArea:
    """Typed Parquet copies of source CSV tables, with their statistics and rejected records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = TableStore(spark, folder)

    def ingest(
        self,
        input_dir: str,
        schemas: Mapping[str, StructType] | None = None,
        blanks_as_null: bool = True,
        keep_file_id: bool = False,
        recover_quotes: bool = False,
    ) -> dict[str, int]:
        """Stage every table in ``input_dir`` and return their row counts.

        Each ingested table fully overwrites its previous version, all in one atomic commit. Tables listed in
        ``schemas`` are read with that schema, by position; the types of the others are inferred. Records with too few
        fields are padded with nulls. Those with too many fields or invalid values go to :meth:`quarantine`.

        With ``recover_quotes``, the column count and types determine record boundaries, so an unclosed quote
        affects only its own line. Short records are then quarantined too, as they may be fragments of a malformed one.
        """
        paths = list_csv_tables(self.spark, input_dir)
        declared_schemas = schemas or {}
        extra_columns = ["file_id"] if keep_file_id else []
        # Observing a write makes the session unserializable, which would break the caller's MLlib models.
        ingest_session = clone_session(self.spark)
        ingest_session.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
        )

        def load_table(table: str) -> Staged | None:
            schema = declared_schemas.get(table)
            records_df = read_records(
                ingest_session, paths[table], schema if recover_quotes else None
            )
            # Schema inference needs an extra pass, and reading a checkpoint is cheaper than parsing again.
            records_df = records_df if schema else materialize(records_df)
            header = schema.names if schema else get_first_header(records_df)
            if header is None:
                logger.warning("Skipped %s, which is empty", paths[table])
                return None
            if recover_quotes and not schema:
                schema = infer_schema(records_df, header)
                records_df = read_records(ingest_session, paths[table], schema)
            cast_exprs = csv_types.build_cast_exprs(
                schema or infer_schema(records_df, header), blanks_as_null
            )
            validated_df = csv_types.with_rejection_reason(
                records_df,
                schema or build_string_schema(header),
                allow_short=not recover_quotes,
            )
            return self._write_records(
                table,
                validated_df,
                [*extra_columns, *cast_exprs],
                [*extra_columns, *header],
            )

        return self._commit(
            {
                table: staged
                for table, staged in for_each(self.spark, paths, load_table).items()
                if staged
            }
        )

    def stage(self, tables: Tables) -> dict[str, int]:
        """Stage tables that are already typed and return their row counts, as :meth:`ingest` does for CSV."""

        def write_table(table: str) -> Staged:
            df = tables[table]
            part = self.store.write(table, tables[table])
            counts = (
                self.store.read_parts([part])
                .select(*_count_exprs(df.columns, "true"))
                .first()
                .asDict()
            )
            return Staged(
                part, _build_table_summary(table, df.schema, df.columns, counts)
            )

        return self._commit(for_each(self.spark, tables, write_table))

    @property
    def latest_delivery(self) -> list[str]:
        """The table names from the most recent ingest, excluding tables left over from earlier ones."""
        return self.store.notes.get("latest_delivery", [])

    def tables(self) -> Tables:
        """Return the tables from the most recent ingest."""
        return {table: self.store.read(table) for table in self.latest_delivery}

    def row_counts(self) -> dict[str, int]:
        """Count the rows of every staged table by reading its files."""
        return for_each(
            self.spark, self._summaries, lambda table: self.store.read(table).count()
        )

    def describe(self) -> DataFrame:
        """Return one row per staged column, with the counts recorded at staging time."""
        return create_local_df(
            self.spark,
            [
                (
                    table,
                    position,
                    column["name"],
                    summary["rows"],
                    column["nulls"],
                    column["type"],
                )
                for table, summary in self._summaries.items()
                for position, column in enumerate(summary["columns"], start=1)
            ],
            "table_name string, column_no int, column_name string, row_count bigint, null_count bigint, "
            "data_type string",
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their table, source file and rejection reason."""
        rejected_dfs = [
            self.store.read(table + REJECTED_SUFFIX).select(
                f"{REJECTION}.*", F.lit(table).alias("table_name")
            )
            for table in self._summaries
            if table + REJECTED_SUFFIX in self.store.parts
        ]
        return union_all(
            [create_local_df(self.spark, [], QUARANTINE_SCHEMA), *rejected_dfs]
        )

    @property
    def _summaries(self) -> dict[str, Any]:
        return self.store.notes.get("summaries", {})

    def _write_records(
        self,
        table: str,
        validated_df: DataFrame,
        columns: Sequence[str],
        header: Sequence[str],
    ) -> Staged:
        """In a single pass, write and count accepted records as ``columns`` and write rejected records unchanged."""
        classified_df = validated_df.selectExpr(
            "file_id",
            "IF(reason IS NULL, fields, NULL) AS fields",
            f"IF(reason IS NULL, NULL, struct(file, file_id, record_no, fields, reason)) AS {REJECTION}",
        ).selectExpr(
            *columns,
            REJECTION,
            f"IF({REJECTION} IS NULL, 'accepted', 'rejected') AS {VERDICT}",
        )
        schemas = {
            "accepted": classified_df.schema[:-2],
            "rejected": classified_df.schema[-2:-1],
        }
        observation = Observation()
        observed_df = classified_df.observe(
            observation,
            *_count_exprs(schemas["accepted"].names, f"{REJECTION} IS NULL"),
        )
        accepted, rejected = self.store.write_divided(
            table, observed_df, VERDICT, schemas
        )
        return Staged(
            accepted,
            _build_table_summary(table, schemas["accepted"], header, observation.get),
            [rejected],
        )

    def _commit(self, staged_tables: Mapping[str, Staged]) -> dict[str, int]:
        parts = {table: [staged.rows] for table, staged in staged_tables.items()}
        parts |= {
            table + REJECTED_SUFFIX: staged.rejected
            for table, staged in staged_tables.items()
        }
        summaries = self._summaries | {
            table: staged.summary for table, staged in staged_tables.items()
        }
        self.store.commit(
            parts, {"summaries": summaries, "latest_delivery": list(staged_tables)}
        )
        return {
            table: staged.summary["rows"] for table, staged in staged_tables.items()
        }
