"""Export datasets as CSV tables with headers that round-trip without loss."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import EPOCH, MICROSECOND, get_column_role, nan_to_null
from tabletwin.runtime import for_each, scratch_dir, get_session
from tabletwin.schema import Tables
from tabletwin.sources import files
from tabletwin.sources.csv_ingest import StagingArea
from tabletwin.sources.csv_records import list_csv_tables

logger = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
REPLACED_SUFFIX = ".replaced"
RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Part files with quoted line breaks aren't splittable on read, so limit their size.
MAX_RECORDS_PER_PART = 1_000_000


def validate_target_paths(
    spark: SparkSession, folder: str, tables: Iterable[str], force: bool = False
) -> dict[str, str]:
    """Return each table's target path. Raises ``FileExistsError`` listing any that exist, unless ``force`` is set."""
    targets = {table: files.join(folder, f"{table}.csv") for table in tables}
    existing_paths = (
        []
        if force
        else [path for path in targets.values() if files.exists(spark, path)]
    )
    if existing_paths:
        raise FileExistsError(
            f"Not replacing {', '.join(existing_paths)} without force."
        )
    return targets


def export_tables(tables: Tables, folder: str, force: bool = False) -> dict[str, str]:
    """Write each table to a ``<table>.csv`` folder of part files with headers and return the paths.

    All targets are validated before anything is written. With ``force``, an existing export is replaced only
    once the new one is complete. The old export is archived to ``<folder>.replaced``, so ``folder`` contains nothing
    that shouldn't be shared. Nulls, empty strings and NaN are all written as empty fields.
    """
    spark = get_session(tables)
    targets = validate_target_paths(spark, folder, tables, force)
    string_dfs = {
        table: df.selectExpr(*map(_csv_field_expr, df.schema))
        for table, df in tables.items()
    }
    archive_dir = _new_archive_path(spark, folder)

    def export_table(table: str) -> None:
        target = targets[table]
        overwrite = force and files.exists(spark, target)
        path = files.join(archive_dir, f"{table}.incoming") if overwrite else target
        # In a single-column table, an unquoted empty field would be an empty line, which readers skip.
        is_single_column = len(string_dfs[table].columns) == 1
        options = {
            "quoteAll": is_single_column,
            "emptyValue": "",
            "maxRecordsPerFile": MAX_RECORDS_PER_PART,
        }
        string_dfs[table].write.options(**RFC_4180_OPTIONS, **options).csv(path)
        files.write_json(
            spark, files.join(path, SCHEMA_FILE), tables[table].schema.jsonValue()
        )
        if overwrite:
            files.move(spark, target, files.join(archive_dir, f"{table}.csv"))
            files.move(spark, path, target)
        logger.info("Exported %s to %s", table, target)

    for_each(spark, tables, export_table)
    return targets


def archive_stale_exports(
    spark: SparkSession, folder: str, current_tables: Collection[str]
) -> None:
    """Move the exported tables in ``folder`` that aren't in ``current_tables`` to ``<folder>.replaced``."""
    archive_dir = _new_archive_path(spark, folder)
    for table, path in list_csv_tables(spark, folder).items():
        if table not in current_tables and files.exists(
            spark, files.join(path, SCHEMA_FILE)
        ):
            files.move(spark, path, files.join(archive_dir, f"{table}.csv"))


def _new_archive_path(spark: SparkSession, folder: str) -> str:
    attempt_id = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return files.join(files.sibling_path(spark, folder, REPLACED_SUFFIX), attempt_id)


def read_exported_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`export_tables` with its original schema, so masked digits remain strings."""
    schema = StructType.fromJson(files.read_json(spark, files.join(path, SCHEMA_FILE)))
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    cast_exprs = [
        f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in schema
    ]
    reader = spark.read.schema(string_schema).options(
        **RFC_4180_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(files.without_globbing(path)).selectExpr(*cast_exprs)


def read_csv_folder(spark: SparkSession, folder: str) -> Tables:
    """Read the tables of a CSV folder, using exported schemas if every table has one and inferring types otherwise."""
    paths = list_csv_tables(spark, folder)
    if all(
        files.exists(spark, files.join(path, SCHEMA_FILE)) for path in paths.values()
    ):
        return for_each(
            spark, paths, lambda table: read_exported_table(spark, paths[table])
        )
    staging = StagingArea(spark, scratch_dir(spark, "staging"))
    staging.ingest(folder)
    return staging.tables()


def _csv_field_expr(field: StructField) -> str:
    column = quoted(field.name)
    if get_column_role(field.dataType) == "unsupported":
        raise ValueError(
            f"CSV can't hold {field.name}, which is {field.dataType.simpleString()}"
        )
    if isinstance(field.dataType, TimestampType):
        return f"CAST({EPOCH} + {MICROSECOND} * unix_micros({column}) AS STRING) || 'Z' AS {column}"
    return f"CAST({nan_to_null(field)} AS STRING) AS {column}"
