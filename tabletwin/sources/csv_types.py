"""Type inference and schema validation for CSV records.

Each type is validated with a regex, because a plain cast would accept 'Y' as a boolean, '1d' as a double,
'2023' as a date and '007' as the number 7.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tabletwin.functions.sql import quoted, string_literal
from tabletwin.functions.values import get_type_family

UNPADDED_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
INTEGER_PATTERN = r"-?[0-9]+"
FRACTION_AND_EXPONENT_PATTERN = r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def _matches_type_expr(value_expr: str, pattern: str, sql_type: str) -> str:
    return rf"({value_expr} RLIKE r'\A{pattern}\z' AND try_cast({value_expr} AS {sql_type}) IS NOT NULL)"


def value_type(value_expr: str) -> str:
    """Build a SQL expression returning the name of the first ``INFERRED_TYPES`` entry matching a non-empty field."""
    integer_part = (
        f"try_cast(regexp_substr({value_expr}, '{INTEGER_PATTERN}') AS BIGINT)"
    )
    return rf"""
        CASE WHEN NOT (ascii({value_expr}) BETWEEN ascii('-') AND ascii('9'))
                  THEN IF(octet_length({value_expr}) IN (4, 5) AND {value_expr} RLIKE r'\A{BOOLEAN_PATTERN}\z', 'boolean', 'string')
             WHEN {_matches_type_expr(value_expr, UNPADDED_INTEGER_PATTERN, "BIGINT")} THEN 'bigint'
             WHEN {value_expr} RLIKE r'\A{UNPADDED_INTEGER_PATTERN}{FRACTION_AND_EXPONENT_PATTERN}\z' AND {integer_part} IS NOT NULL
                  THEN 'double'
             WHEN {_matches_type_expr(value_expr, DATE_PATTERN, "DATE")} THEN 'date'
             WHEN {_matches_type_expr(value_expr, DATE_PATTERN + TIME_PATTERN + "(?:[.][0-9]+)?", "TIMESTAMP_NTZ")} THEN 'timestamp'
             ELSE 'string'
        END"""


def resolve_column_type(value_types: Collection[str]) -> str:
    """Resolve the inferred types of a column's values to a common type, falling back to string."""
    distinct_types = set(value_types)
    if distinct_types == {"bigint", "double"}:
        return "double"
    return distinct_types.pop() if len(distinct_types) == 1 else "string"


def compute_type_stats(records: DataFrame) -> DataFrame:
    """Compute ``value_count`` and the minimum value (``example``) per 1-based ``column_no`` and ``value_type``."""
    return (
        records.selectExpr("posexplode(fields) AS (place, field)")
        .filter("field != ''")
        .selectExpr(
            "place + 1 AS column_no", f"{value_type('field')} AS value_type", "field"
        )
        .mapInArrow(
            _aggregate_batch_type_stats,
            "column_no int, value_type string, field_count bigint, field_min string",
        )
        .groupBy("column_no", "value_type")
        .agg(
            F.expr("sum(field_count) AS value_count"),
            F.expr("min(field_min) AS example"),
        )
    )


def _aggregate_batch_type_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch, since Spark sorts the whole partition to compute a grouped min over strings."""
    for batch in batches:
        groups = pa.table(batch).group_by(
            ["column_no", "value_type"], use_threads=False
        )
        yield from groups.aggregate([("field", "count"), ("field", "min")]).to_batches()


def pattern_for_type(data_type: DataType) -> str:
    """Return the regex that non-empty fields of a non-string column must match."""
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    timezone_suffix = "Z?" if isinstance(data_type, TimestampType) else ""
    patterns = {
        "number": INTEGER_PATTERN + FRACTION_AND_EXPONENT_PATTERN,
        "boolean": BOOLEAN_PATTERN,
        "date": DATE_PATTERN,
        "timestamp": DATE_PATTERN
        + TIME_PATTERN
        + r"(?:\.[0-9]{1,6})?"
        + timezone_suffix,
    }
    if get_type_family(data_type) not in patterns:
        raise ValueError(f"A CSV column can't have the type {data_type.simpleString()}")
    return patterns[get_type_family(data_type)]


def with_rejection_reason(
    records: DataFrame, schema: StructType, allow_short: bool = True
) -> DataFrame:
    """Validate non-header records against ``schema`` and add a rejection ``reason``, which is null if valid."""
    checks = [
        "WHEN NOT well_quoted THEN 'broken quoting'",
        f"WHEN size(fields) > {len(schema)} THEN 'too many fields'",
    ]
    checks += (
        []
        if allow_short
        else [f"WHEN size(fields) < {len(schema)} THEN 'too few fields'"]
    )
    for index, field in enumerate(schema):
        if not isinstance(field.dataType, StringType):
            value_expr = f"get(fields, {index})"
            sql_type = field.dataType.simpleString()
            is_valid = _matches_type_expr(
                value_expr, pattern_for_type(field.dataType), sql_type
            )
            checks.append(
                f"WHEN {value_expr} != '' AND NOT {is_valid} THEN {string_literal(f'{field.name} is no {sql_type}')}"
            )
    return records.filter("record_no > 0").withColumn(
        "reason", F.expr(f"CASE {' '.join(checks)} END")
    )


def build_cast_exprs(schema: StructType, blanks_as_null: bool = True) -> list[str]:
    """Build SQL expressions that cast the ``fields`` of valid records to the columns of ``schema``, by position."""
    cast_exprs = []
    for index, field in enumerate(schema):
        value_expr = f"get(fields, {index})"
        if blanks_as_null or not isinstance(field.dataType, StringType):
            value_expr = f"IF({value_expr} = '', NULL, {value_expr})"
        cast_exprs.append(
            f"CAST({value_expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
    return cast_exprs
