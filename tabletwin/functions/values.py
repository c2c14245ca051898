"""Column type classification and exact conversions that don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tabletwin.functions.sql import quoted

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"
LAST_MICROSECOND = 253_402_300_799_999_999
MICROS_PER_DAY = 86_400_000_000
MAX_UNHASHED_LENGTH = 63

_TYPE_FAMILIES = (
    (NumericType, "number"),
    (StringType, "text"),
    (BooleanType, "boolean"),
    (DateType, "date"),
    ((TimestampNTZType, TimestampType), "timestamp"),
    (BinaryType, "binary"),
)
_ROLES = {
    "number": "numerical",
    "text": "categorical",
    "boolean": "boolean",
    "date": "datetime",
    "timestamp": "datetime",
}


def get_type_family(data_type: DataType) -> str | None:
    """Return the type family, or None for nested types. Columns in the same family are comparable by value."""
    return next(
        (family for types, family in _TYPE_FAMILIES if isinstance(data_type, types)),
        None,
    )


def get_column_role(data_type: DataType) -> str:
    return _ROLES.get(get_type_family(data_type), "unsupported")


def is_ordered(data_type: DataType) -> bool:
    """Return True for numeric, date and timestamp types. Other types are only compared for equality."""
    return get_column_role(data_type) in ("numerical", "datetime")


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def type_name(data_type: DataType) -> str:
    return (
        "timestamp"
        if get_type_family(data_type) == "timestamp"
        else data_type.simpleString()
    )


def nan_to_null(field: StructField) -> str:
    """Replace NaN with null."""
    column = quoted(field.name)
    return (
        f"IF(isnan({column}), NULL, {column})"
        if is_floating(field.dataType)
        else column
    )


def finite(field: StructField) -> str:
    """Replace NaN and infinite values with null."""
    column = quoted(field.name)
    return (
        f"IF(abs({column}) < double('inf'), {column}, NULL)"
        if is_floating(field.dataType)
        else column
    )


def epoch_micros(field: StructField) -> str:
    """Convert a timestamp to epoch microseconds."""
    column = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({column})"
    return f"(({column} - {EPOCH}) DIV {MICROSECOND})"


def as_micros(field: StructField) -> str:
    """Convert a timestamp or a date (at midnight) to epoch microseconds."""
    is_date = isinstance(field.dataType, DateType)
    return (
        f"(unix_date({quoted(field.name)}) * {MICROS_PER_DAY})"
        if is_date
        else epoch_micros(field)
    )


def from_micros(micros: str, data_type: DataType) -> str:
    """Invert :func:`as_micros`, rounding down to the day for dates."""
    if isinstance(data_type, DateType):
        return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"
    if isinstance(data_type, TimestampType):
        return f"timestamp_micros({micros})"
    return f"({EPOCH} + {MICROSECOND} * {micros})"


def as_number(field: StructField) -> str:
    """Convert an ordered column to a finite double or null. Dates and timestamps become epoch seconds."""
    family = get_type_family(field.dataType)
    if family == "date":
        return f"(unix_date({quoted(field.name)}) * 86400D)"
    if family == "timestamp":
        return f"({epoch_micros(field)} / 1e6D)"
    return f"(CAST({finite(field)} AS DOUBLE) + 0D)"


def from_number(number: str, data_type: DataType) -> str:
    """Invert :func:`as_number`, rounding to the nearest value of ``data_type``."""
    if isinstance(data_type, DateType):
        return f"date_from_unix_date(CAST(rint({number} / 86400) AS INT))"
    if get_type_family(data_type) == "timestamp":
        micros = f"CAST(rint({number} * 1e6D) AS BIGINT)"
        return from_micros(
            f"IF({micros} > {LAST_MICROSECOND}, {LAST_MICROSECOND}, {micros})",
            data_type,
        )
    rounded = f"rint({number})" if isinstance(data_type, IntegralType) else number
    return f"CAST({rounded} AS {data_type.simpleString()})"


def is_integer_valued(field: StructField) -> str:
    """Build a predicate that checks whether a number is an integer that fits in 64 bits."""
    column = quoted(field.name)
    is_integer = f"{column} = try_cast({column} AS BIGINT)"
    return (
        f"({is_integer} AND {column} < {2.0**63!r}D)"
        if is_floating(field.dataType)
        else f"({is_integer})"
    )


def as_text(field: StructField) -> str:
    """Cast the column to a string, normalizing numbers so that equal values match across types: 1.0 becomes '1'."""
    column = quoted(field.name)
    text = f"CAST({nan_to_null(field)} AS STRING)"
    if isinstance(field.dataType, DecimalType) and field.dataType.scale > 0:
        text = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {text}))"
    if isinstance(field.dataType, FractionalType):
        return f"IF({is_integer_valued(field)}, CAST(CAST({column} AS BIGINT) AS STRING), {text})"
    return text


def as_join_key(field: StructField, other_field: StructField) -> str:
    """Normalize the column to a join key that matches the key of ``other_field`` exactly when the values are equal."""
    if isinstance(field.dataType, IntegralType) and isinstance(
        other_field.dataType, IntegralType
    ):
        return f"CAST({quoted(field.name)} AS BIGINT)"
    return as_text(field)


def as_primitive(field: StructField) -> tuple[str, str]:
    """Return the cheapest type (bigint, double or string) that preserves distinct values, and the SQL to cast to it."""
    column = quoted(field.name)
    family = get_type_family(field.dataType)
    if is_floating(field.dataType):
        return "double", f"(CAST({nan_to_null(field)} AS DOUBLE) + 0D)"
    if family == "date":
        return "bigint", f"CAST(unix_date({column}) AS BIGINT)"
    if family == "timestamp":
        return "bigint", epoch_micros(field)
    if family == "boolean" or isinstance(field.dataType, IntegralType):
        return "bigint", f"CAST({column} AS BIGINT)"
    return "string", hash_long_text(
        f"hex({column})" if family == "binary" else f"CAST({column} AS STRING)"
    )


def as_composite_key(*fields: StructField) -> str:
    """Build a string key that matches exactly when all fields match (numbers by value). Null if any field is null."""
    parts = [
        (
            as_text(f)
            if get_type_family(f.dataType) == "number"
            else f"string({as_primitive(f)[1]})"
        )
        for f in fields
    ]
    return (
        "concat("
        + ", ".join(f"string(length({part})), ':', {part}" for part in parts)
        + ")"
    )


def hash_long_text(text: str) -> str:
    """Replace long strings with their SHA-256 digest and leave short ones unchanged, preserving equality.

    A digest is longer than any unhashed string, so the two can't collide.
    """
    return (
        f"IF(octet_length({text}) > {MAX_UNHASHED_LENGTH}, sha2({text}, 256), {text})"
    )
