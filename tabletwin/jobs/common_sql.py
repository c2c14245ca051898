"""Shared helpers for the jobs' DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

_ACCOUNTS = (
    "account_number sub_account_number source_application source_application_instance line_of_business_name "
    "line_of_business_code client prod_parallel_flag credit_limit:double"
)
_EXCEPTIONS = "exception_id exception_type exception_status created_date:date exposure:double escalated:boolean"
_ITEMS = (
    "item_id exception_id account_number sub_account_number source_application source_application_instance "
    "item_type reason_code executive_reason_code quantity:bigint amount:double fee:double booked_at:timestamp "
    "received_at:timestamp narrative"
)
# Each table's columns in order, as name:type. The type defaults to string.
_TABLE_SCHEMAS = {
    "recon_accounts": _ACCOUNTS,
    "recon_exceptions": _EXCEPTIONS,
    "recon_items": _ITEMS,
    "recon_matches": "match_id item_id match_type matched_date:date",
    "copy_accounts": _ACCOUNTS.replace(
        "sub_account_number", "sub_account_number:bigint"
    ).replace("prod_", ""),
    "copy_exceptions": f"{_EXCEPTIONS} batch_label",
    "copy_items": _ITEMS.replace("received_at:timestamp ", ""),
    "copy_matches": "match_id match_type matched_date:date item_id",
    "desk_batches": "batch_id:bigint loaded_at:timestamp feed control_deal_id:bigint",
    "desk_fixings": "series_id:bigint fix_date:date loaded_at:timestamp rate:double",
    "desk_deals": "deal_id:bigint batch_id:bigint rolled_from:bigint priced_series:bigint priced_on:date "
    "traded_on:date settled_on:date deal_type notional:double premium:double",
    "region": "r_regionkey:bigint r_name",
    "nation": "n_nationkey:bigint n_name n_regionkey:bigint",
    "customer": "c_custkey:bigint c_name c_nationkey:bigint c_acctbal:double c_mktsegment",
    "supplier": "s_suppkey:bigint s_name s_nationkey:bigint s_acctbal:double",
    "part": "p_partkey:bigint p_name p_brand p_type p_size:bigint p_retailprice:double",
    "orders": "o_orderkey:bigint o_custkey:bigint o_orderstatus o_totalprice:double o_orderdate:timestamp "
    "o_orderpriority",
    "lineitem": "l_orderkey:bigint l_partkey:bigint l_suppkey:bigint l_linenumber:bigint l_quantity:double "
    "l_extendedprice:double l_discount:double l_tax:double l_returnflag l_linestatus l_shipdate:timestamp",
    "events": "event_id:bigint ts:timestamp user_id:bigint event_type value:double props",
    "conversations": "conv_id:bigint turn:bigint role text",
    "documents": "doc_id:bigint text lang source n_chars:bigint",
}
COLUMN_TYPES = {
    table: {
        name: dtype or "string"
        for name, _, dtype in (column.partition(":") for column in schema.split())
    }
    for table, schema in _TABLE_SCHEMAS.items()
}
WHITESPACE = r"\t-\r\x{85}\p{Z}"


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def list_columns(tables: Iterable[str], *dtypes: str) -> list[tuple[str, str]]:
    """Return the (table, column) pairs of ``tables``, optionally filtered by data type."""
    return [
        (t, name)
        for t in tables
        for name, dtype in COLUMN_TYPES[t].items()
        if not dtypes or dtype in dtypes
    ]


def place(table: str, column: str) -> int:
    return list(COLUMN_TYPES[table]).index(column) + 1


def value(table: str, column: str) -> str:
    """Return SQL for the column with NaN replaced by null."""
    return (
        f'IF(isnan("{column}"), NULL, "{column}")'
        if COLUMN_TYPES[table][column] == "double"
        else f'"{column}"'
    )


def number(table: str, column: str) -> str:
    """Convert the column to a finite double or null. Dates and timestamps become epoch seconds."""
    if COLUMN_TYPES[table][column] in ("date", "timestamp"):
        return f"(epoch_us({column}::TIMESTAMP) / 1e6)"
    return f"IF(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"


def round_ratio_half_even(numerator: str, denominator: str) -> str:
    """Round a ratio of integers half-to-even to 4 decimal places, avoiding floating-point error on ties."""
    quotient = f"({numerator}) * 10000 // ({denominator})"
    twice_remainder = f"({numerator}) * 10000 % ({denominator}) * 2"
    round_up = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1)"
    return f"(({quotient} + ({round_up})::INT) / 10000)"


def redact_sql(message: str, names: Iterable[str]) -> str:
    for name in names:
        pattern = f"({name}[{WHITESPACE}]*=[{WHITESPACE}]*)[^,{WHITESPACE}]+"
        message = rf"regexp_replace({message}, '{pattern}', '\1<redacted>', 'g')"
    return message
