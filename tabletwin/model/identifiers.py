"""Plan how each key column of a generated table is populated, and generate new keys in the format of the real ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FractionalType

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.masks import format_pattern
from tabletwin.functions.sql import double_array, quoted, string_literal
from tabletwin.functions.values import LAST_MICROSECOND, get_type_family, from_number
from tabletwin.model.families import NumberedRows
from tabletwin.model.numeric import NumericMarginal
from tabletwin.operators.ordering import with_interval_indexes
from tabletwin.schema import Link, RelationalSchema

ALPHABETS = {"A": (ord("A"), 26), "a": (ord("a"), 26), "9": (ord("0"), 10)}
SUFFICIENT_KEY_CAPACITY = 1 << 50
YEAR_2000_EPOCH_SECONDS = 946_684_800
SECONDS_PER_KEY = {"date": 86_400, "timestamp": 1}
# Column types that are poorly suited to making a composite key unique, least suitable first.
UNSUITABLE_KEY_TYPES = ("boolean", "date", "timestamp", "measure")


class KeysExhaustedError(ValueError):
    """Raised when a key's data type has fewer distinct values than the table requires."""


@dataclass(frozen=True)
class KeyPlan:
    """Plan for generating a table's unique keys and valid foreign keys.

    ``links`` populate the foreign keys, one per column; the first determines the row count. ``unique`` columns allow
    no duplicates and ``required`` columns allow no nulls. ``fresh`` columns are numbered across the whole table and
    ``line_number`` within the first parent. ``partner`` is the link whose parents are distinct within each family.
    ``measures`` are fractional or boolean primary key columns that are not part of any link. Like dates and timestamps,
    they follow their real distribution, and another key column provides uniqueness if one is available.
    """

    links: tuple[Link, ...]
    unique: frozenset[str]
    required: frozenset[str]
    fresh: tuple[str, ...]
    line_number: str | None
    partner: Link | None
    measures: frozenset[str]

    @classmethod
    def of(cls, schema: RelationalSchema, table: str) -> KeyPlan:
        primary_key = schema.primary_keys[table]
        unique_cols = schema.referred_columns(table)
        table_schema = schema.tables[table]
        link_cols = {
            *unique_cols,
            *(link.child_key for link in schema.links_from(table)),
        }
        measures = {
            c
            for c in primary_key
            if isinstance(table_schema[c].dataType, (FractionalType, BooleanType))
        } - link_cols
        if len(primary_key) == 1:
            unique_cols.update(primary_key)
        fk_links: dict[str, Link] = {}
        for link in schema.links_from(table):
            fk_links.setdefault(link.child_key, link)
        sequence_cols = [
            column
            for column in schema.tables[table].names
            if column in unique_cols and column not in fk_links
        ]
        # A link that the table's keys depend on must come first, since the first link drives row generation.
        sorted_fk_cols = sorted(
            fk_links,
            key=lambda column: (column not in unique_cols, column not in primary_key),
        )
        links = [fk_links[column] for column in sorted_fk_cols]

        def rank_suitability(column: str) -> int:
            type_family = get_type_family(table_schema[column].dataType)
            key_type = (
                "measure"
                if column in measures and type_family == "number"
                else type_family
            )
            return (
                UNSUITABLE_KEY_TYPES.index(key_type)
                if key_type in UNSUITABLE_KEY_TYPES
                else len(UNSUITABLE_KEY_TYPES)
            )

        line_number = partner_link = None
        if primary_key and unique_cols.isdisjoint(primary_key):
            non_fk_cols = sorted(
                (column for column in primary_key if column not in fk_links),
                key=rank_suitability,
            )
            if not non_fk_cols:
                links.sort(key=lambda link: link.child_key not in primary_key)
                partner_link = links[1]
            elif (
                links
                and links[0].child_key in primary_key
                and non_fk_cols[-1] not in measures
            ):
                line_number = non_fk_cols[-1]
            else:
                sequence_cols.append(non_fk_cols[-1])
        required_cols = frozenset({*unique_cols, *primary_key})
        return cls(
            tuple(links),
            frozenset(unique_cols),
            required_cols,
            tuple(sequence_cols),
            line_number,
            partner_link,
            frozenset(measures),
        )

    @property
    def columns(self) -> set[str]:
        """The columns populated by this plan; all others are modelled."""
        return {
            *self.fresh,
            self.line_number,
            *(link.child_key for link in self.links),
        } - {None, *self.measures}


def infer_key_format(df: DataFrame, column: str) -> str:
    """Return the most common format of a string key, such as 'AAA-999'."""
    formats_df = (
        df.filter(f"{quoted(column)} != ''")
        .groupBy(format_pattern(quoted(column)).alias("format"))
        .count()
    )
    most_common = formats_df.orderBy(F.desc("count"), "format").first()
    return most_common["format"] if most_common else "9"


def check_key_capacity(name: str, data_type: DataType, num_keys: int) -> None:
    """Raise :class:`KeysExhaustedError` if ``num_keys`` date or timestamp keys would run past the year 9999."""
    step = SECONDS_PER_KEY.get(get_type_family(data_type))
    if step and num_keys > (
        capacity := (LAST_MICROSECOND // 10**6 - YEAR_2000_EPOCH_SECONDS) // step + 1
    ):
        raise KeysExhaustedError(
            f"{name} alone makes {num_keys} rows unique, but has room for only {capacity}."
        )


def unique_key_sql(
    index_expr: str, data_type: DataType, text_format: str | None
) -> str:
    """Build a SQL expression that maps the zero-based ``index_expr`` to a unique key.

    Numeric keys become bigint to support any scale. String keys encode the index as a mixed-radix number in their
    format, with digits appended once the format's capacity is exceeded.
    """
    type_family = get_type_family(data_type)
    if type_family in SECONDS_PER_KEY:
        return from_number(
            f"({YEAR_2000_EPOCH_SECONDS}D + {index_expr} * {SECONDS_PER_KEY[type_family]})",
            data_type,
        )
    if type_family != "text":
        return f"({index_expr} + 1)"
    char_exprs, capacity, prefix = [], 1, text_format
    while prefix and capacity < SUFFICIENT_KEY_CAPACITY:
        prefix, symbol = prefix[:-1], prefix[-1]
        first_code, radix = ALPHABETS.get(symbol, (0, 1))
        char_exprs.append(
            f"char({first_code} + {index_expr} DIV {capacity} % {radix})"
            if radix > 1
            else string_literal(symbol)
        )
        capacity *= radix
    overflow_expr = f"IF({index_expr} < {capacity}, '', CAST({index_expr} DIV {capacity} AS STRING))"
    return f"concat({', '.join([string_literal(prefix), *reversed(char_exprs), overflow_expr])})"


def with_distinct_measure(
    rows: NumberedRows, marginal: NumericMarginal, draws: RandomDraws, output_col: str
) -> DataFrame:
    """Add a column of unique numbers that follow the real distribution and stay within its range, if it has one."""
    knots = sorted({*marginal.lows, *marginal.highs[-1:]}) or [0.0]
    knots += [knots[0] + max(1, abs(knots[0]))] * (len(knots) == 1)
    weights = np.array([*marginal.counts, 1][: len(knots) - 1], float)
    offsets = np.concatenate([[0], np.cumsum(weights)]) / weights.sum() * rows.count
    slopes = np.diff(knots) / np.maximum(np.diff(offsets), 1e-9)
    offset, knot, slope = (
        f"{double_array(values)}[_cell]" for values in (offsets, knots, slopes)
    )
    binned_df = with_interval_indexes(
        rows.shuffled(draws, output_col).rows,
        {"_cell": (offsets[:-1], f"{output_col} + 0.5D")},
    )
    return binned_df.withColumn(
        output_col, F.expr(f"{knot} + ({output_col} + 0.5D - {offset}) * {slope}")
    ).drop("_cell")
