"""Foreign key discovery based on inclusion dependencies between columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, StructField

from tabletwin.functions.sql import double_array, quoted
from tabletwin.functions.values import (
    as_primitive,
    as_text,
    get_type_family,
    is_integer_valued,
    nan_to_null,
)
from tabletwin.operators.counting import sketch_columns
from tabletwin.operators.melting import ColumnName, melt
from tabletwin.operators.profiling import comparable_columns
from tabletwin.runtime import materialize, get_session, create_local_df, spread
from tabletwin.schema import LINK_SCHEMA, Tables

ColumnPair = tuple[ColumnName, ColumnName]

MIN_MATCH_RATIO = 0.9
MIN_PARENT_COVERAGE = 0.9
SAMPLED_VALUES = 4_096
MAX_BROADCAST_SAMPLE = 2_000_000
RATIO_SCHEMA = "child_distinct bigint, matched_distinct bigint, match_ratio double, parent_coverage double"


def inclusion_ratios(
    tables: Tables, keys: Sequence[ColumnName], row_counts: dict[str, int] | None = None
) -> DataFrame:
    """Compute the inclusion ratios of every column against each type-compatible key in another table.

    ``match_ratio`` is the fraction of the column's distinct values found in the key. If ``row_counts`` is given,
    ``parent_coverage`` is the number of matched values divided by the parent's row count. Columns with no values
    are omitted. All pairs are measured in a single shuffle of the distinct values instead of one join per pair.
    """
    pairs = _comparable_pairs(tables, comparable_columns(tables), keys)
    if not pairs:
        return create_local_df(
            get_session(tables), [], f"{LINK_SCHEMA}, {RATIO_SCHEMA}"
        )
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    parent_rows = (
        f"{double_array(row_counts[table] for table, _ in columns)}[parent]"
        if row_counts
        else "double(NULL)"
    )
    projected = {
        table: spread(
            tables[table].select(
                *(
                    quoted(column)
                    for column_table, column in columns
                    if column_table == table
                )
            )
        )
        for table in dict(columns)
    }
    by_value = _values(projected, columns).groupBy("family", "whole", "real", "text")
    memberships = by_value.agg(
        F.expr(f"{_membership_bitset_sql(len(columns))} AS holders")
    )
    return _count_shared_values(memberships, "holders", columns, pairs).selectExpr(
        "* EXCEPT (parent)",
        "matched_distinct / child_distinct AS match_ratio",
        f"matched_distinct / {parent_rows} AS parent_coverage",
    )


def approx_inclusion_ratios(
    tables: Tables, columns: Sequence[ColumnName], sample_size: int = SAMPLED_VALUES
) -> DataFrame:
    """Estimate the ``match_ratio`` between all ``columns`` of different tables, shuffling only a sample.

    About ``sample_size`` distinct values per column are sampled by hash and matched against all values of every
    other column. The standard error is therefore below ``0.5 / sqrt(sample_size)`` regardless of differences
    in cardinality, and low-cardinality columns are measured exactly.
    """
    pairs = _comparable_pairs(tables, columns, columns)
    if not pairs:
        return create_local_df(
            get_session(tables), [], f"{LINK_SCHEMA}, match_ratio double"
        )
    sample_rates = [
        min(1.0, sample_size / max(1, s.distinct))
        for s in sketch_columns(tables, columns).values()
    ]
    hashed = _values(tables, columns).selectExpr(
        "subject", "xxhash64(family, whole, real, text) AS value"
    )
    sample = materialize(
        hashed.filter(
            f"shiftrightunsigned(value, 11) / {2**53}D < {double_array(sample_rates)}[subject]"
        )
        .groupBy("value")
        .agg(F.expr(f"{_membership_bitset_sql(len(columns))} AS sampled_for"))
    )
    sampled_hashes = sample.select("value")
    sampled_hashes = (
        F.broadcast(sampled_hashes)
        if sample.count() <= MAX_BROADCAST_SAMPLE
        else sampled_hashes
    )
    by_value = hashed.join(sampled_hashes, "value", "left_semi").groupBy("value")
    memberships = by_value.agg(
        F.expr(f"{_membership_bitset_sql(len(columns))} AS holders")
    ).join(sample, "value")
    return _count_shared_values(memberships, "sampled_for", columns, pairs).selectExpr(
        "child_table",
        "child_key",
        "parent_table",
        "parent_key",
        "matched_distinct / child_distinct AS match_ratio",
    )


def infer_links(
    ratios: DataFrame, min_match_ratio: float = MIN_MATCH_RATIO
) -> DataFrame:
    """Return the :func:`inclusion_ratios` pairs that meet ``min_match_ratio``, rounding the ratio to 4 decimals.

    If two columns contain each other, keep only the link whose parent table sorts first.
    """
    pair_key = "sort_array(array(array(child_table, child_key), array(parent_table, parent_key)))"
    return (
        ratios.filter(F.col("match_ratio") >= min_match_ratio)
        .withColumn("mirrored", F.expr(f"count(*) OVER (PARTITION BY {pair_key}) = 2"))
        .filter("NOT mirrored OR parent_table < child_table")
        .selectExpr(
            "child_table",
            "child_key",
            "parent_table",
            "parent_key",
            "'many-to-one' AS cardinality",
            "bround(match_ratio, 4) AS match_ratio",
        )
    )


def select_best_parents(
    ratios: DataFrame,
    min_match_ratio: float = MIN_MATCH_RATIO,
    min_parent_coverage: float = MIN_PARENT_COVERAGE,
) -> DataFrame:
    """Filter :func:`inclusion_ratios` to the parent with the highest coverage for each column.

    Dense integer keys contain each other, so inclusion alone yields many false positives; a true child also
    references most of its parent's keys. This filter drops valid links that reference only a few parent rows.
    """
    sort_order = "parent_coverage DESC, match_ratio DESC, parent_table, parent_key"
    return (
        ratios.filter(
            (F.col("match_ratio") >= min_match_ratio)
            & (F.col("parent_coverage") >= min_parent_coverage)
        )
        .withColumn(
            "place",
            F.expr(
                f"row_number() OVER (PARTITION BY child_table, child_key ORDER BY {sort_order})"
            ),
        )
        .filter("place = 1")
        .drop("place")
    )


def _comparable_pairs(
    tables: Tables, children: Sequence[ColumnName], parents: Sequence[ColumnName]
) -> list[ColumnPair]:
    type_families = {
        (table, name): get_type_family(tables[table].schema[name].dataType)
        for table, name in {*children, *parents}
    }
    return [
        (c, p)
        for c in children
        for p in parents
        if c[0] != p[0] and type_families[c] == type_families[p]
    ]


def _values(tables: Tables, columns: Sequence[ColumnName]) -> DataFrame:
    """Return non-null values in canonical form, so that integer 23, double 23.0 and decimal 23.00 compare equal."""
    type_families = sorted(
        {
            get_type_family(tables[table].schema[column].dataType)
            for table, column in columns
        }
    )
    melted = melt(
        tables,
        columns,
        family=lambda field: type_families.index(get_type_family(field.dataType)),
        whole=lambda field: f"CAST({_canonical_value_exprs(field).get('whole', 'NULL')} AS BIGINT)",
        real=lambda field: f"CAST({_canonical_value_exprs(field).get('real', 'NULL')} AS DOUBLE)",
        text=lambda field: f"CAST({_canonical_value_exprs(field).get('text', 'NULL')} AS STRING)",
    )
    return melted.dropna(how="all", subset=["whole", "real", "text"])


def _canonical_value_exprs(field: StructField) -> dict[str, str]:
    column = quoted(field.name)
    if not isinstance(field.dataType, FractionalType):
        sql_type, value = as_primitive(field)
        return {"whole" if sql_type == "bigint" else "text": value}
    is_integer = f"coalesce({is_integer_valued(field)}, false)"
    if isinstance(field.dataType, DecimalType):
        fits_double = f"try_cast(CAST({column} AS DOUBLE) AS {field.dataType.simpleString()}) <=> {column}"
        return {
            "whole": f"IF({is_integer}, {column}, NULL)",
            "real": f"IF(NOT {is_integer} AND {fits_double}, {column}, NULL)",
            "text": f"IF({is_integer} OR {fits_double}, NULL, {as_text(field)})",
        }
    return {
        "whole": f"IF({is_integer}, {column}, NULL)",
        "real": f"IF({is_integer}, NULL, {nan_to_null(field)})",
    }


def _membership_bitset_sql(num_columns: int) -> str:
    """Return SQL that aggregates a group's subjects into a bitset, stored as an array of 64-bit words."""
    words = range(math.ceil(num_columns / 64))
    word_exprs = (
        f"bit_or(IF(subject DIV 64 = {word}, shiftleft(1L, subject % 64), 0))"
        for word in words
    )
    return f"array({', '.join(word_exprs)})"


def _bitset_members_sql(bitset: str, subjects: Sequence[int]) -> str:
    """Return SQL that filters ``subjects`` to those present in ``bitset``."""
    return f"filter(array({', '.join(map(str, subjects))}), n -> getbit({bitset}[CAST(n DIV 64 AS INT)], n % 64) = 1)"


def _count_shared_values(
    memberships: DataFrame,
    child_bitset: str,
    columns: Sequence[ColumnName],
    pairs: Sequence[ColumnPair],
) -> DataFrame:
    """Count shared values per column pair, given one row per value with its ``holders`` membership bitset.

    A value counts toward the child columns in ``child_bitset``. Values with identical bitsets are pre-aggregated,
    so column pairs are exploded once per combination of bitsets rather than once per value.
    """
    column_index = {column: subject for subject, column in enumerate(columns)}
    children, parents = (
        sorted({column_index[column] for column in side}) for side in zip(*pairs)
    )
    shared_counts = (
        memberships.groupBy(F.col(child_bitset).alias("children"), "holders")
        .count()
        .selectExpr(
            f"explode({_bitset_members_sql('children', children)}) AS child",
            "holders",
            "count",
        )
        .selectExpr(
            "child",
            f"explode(array_union({_bitset_members_sql('holders', parents)}, array(child))) AS parent",
            "count",
        )
        .groupBy("child", "parent")
        .agg(F.expr("sum(count) AS shared"))
        .groupBy("child")
        .agg(F.expr("map_from_entries(collect_list(struct(parent, shared))) AS shared"))
    )
    pairs_df = create_local_df(
        memberships.sparkSession,
        [
            (*child, *parent, column_index[child], column_index[parent])
            for child, parent in pairs
        ],
        f"{LINK_SCHEMA}, child int, parent int",
    )
    return pairs_df.join(F.broadcast(shared_counts), "child").selectExpr(
        "* EXCEPT (child, shared)",
        "shared[child] AS child_distinct",
        "coalesce(shared[parent], 0) AS matched_distinct",
    )
