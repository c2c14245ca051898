"""Cardinality and fan-out statistics for parent-child relationships.

Both sides of a link are counted in a single aggregation instead of a join. Duplicate parent keys therefore cause no
row explosion, and partial aggregation reduces even a heavily skewed key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_text, as_composite_key
from tabletwin.operators.keys import MIN_UNIQUENESS
from tabletwin.operators.melting import ColumnName, label_columns, melt
from tabletwin.runtime import get_session, create_local_df, attach_labels
from tabletwin.schema import Link, Tables, key_column_name

CHILD_LABEL_SCHEMA = "child_table string, child_key string"
MAX_TRACKED_KEYS = 16_384


def child_key_columns(links: Sequence[Link]) -> list[ColumnName]:
    return [(link.child_table, link.joined.child_key) for link in links]


def parent_key_columns(links: Sequence[Link]) -> list[ColumnName]:
    return [(link.parent_table, link.joined.parent_key) for link in links]


def with_composite_keys(tables: Tables, links: Sequence[Link]) -> Tables:
    """Return ``tables`` with an extra column per composite key in ``links``, null if any component is null."""
    keyed_tables = dict(tables)
    for table, key in dict.fromkeys(
        side for link in links if link != link.joined for side in (link[:2], link[2:])
    ):
        key_fields = (tables[table].schema[column] for column in key)
        keyed_tables[table] = keyed_tables[table].withColumn(
            key_column_name(key), F.expr(as_composite_key(*key_fields))
        )
    return keyed_tables


def family_sizes(
    tables: Tables,
    child_columns: Sequence[ColumnName],
    parent_columns: Sequence[ColumnName] = (),
) -> DataFrame:
    """Return the child row count (``children``) and a ``has_parent`` flag per ``subject`` and ``key``, including null.

    ``subject`` is the column's index in ``child_columns`` and, if given, its parent's index in ``parent_columns``.
    """
    key_fields = [
        tables[table].schema[column]
        for table, column in [*child_columns, *parent_columns]
    ]
    all_integers = all(isinstance(field.dataType, IntegralType) for field in key_fields)

    def cast_key(field: StructField) -> str:
        return (
            f"CAST({quoted(field.name)} AS BIGINT)" if all_integers else as_text(field)
        )

    keys_df = melt(tables, child_columns, key=cast_key, is_child=lambda _: "true")
    if parent_columns:
        keys_df = keys_df.unionByName(
            melt(
                tables, parent_columns, key=cast_key, is_child=lambda _: "false"
            ).dropna()
        )
    return keys_df.groupBy("subject", "key").agg(
        F.expr("count_if(is_child) AS children"),
        F.expr("NOT bool_and(is_child) AS has_parent"),
    )


def size_histogram(child_counts_df: DataFrame) -> DataFrame:
    """Count ``keys`` by subject, number of ``children`` and ``kind`` ('parent', 'orphan' or 'null').

    Child counts that sum to n rows have fewer than sqrt(2n) distinct values, so the histogram stays small.
    """
    kind_expr = "CASE WHEN key IS NULL THEN 'null' WHEN has_parent THEN 'parent' ELSE 'orphan' END AS kind"
    return child_counts_df.groupBy("subject", "children", F.expr(kind_expr)).agg(
        F.expr("count(*) AS keys")
    )


def link_histogram(tables: Tables, links: Sequence[Link]) -> DataFrame:
    """Compute the :func:`size_histogram` for each link; ``subject`` is the index in ``links``."""
    if not links:
        return create_local_df(
            get_session(tables),
            [],
            "subject int, children bigint, kind string, keys bigint",
        )
    return size_histogram(
        family_sizes(
            with_composite_keys(tables, links),
            child_key_columns(links),
            parent_key_columns(links),
        )
    )


def count_join_rows(tables: Tables, links: Sequence[Link]) -> dict[Link, int]:
    """Compute the inner join row count for each link without running the join."""
    keyed_tables = with_composite_keys(tables, links)
    child_keys_df = melt(
        keyed_tables, child_key_columns(links), key=as_text, is_child=lambda _: "true"
    )
    keys_df = child_keys_df.unionByName(
        melt(
            keyed_tables,
            parent_key_columns(links),
            key=as_text,
            is_child=lambda _: "false",
        )
    ).dropna()
    pair_counts_df = keys_df.groupBy("subject", "key").agg(
        F.expr("count_if(is_child) * count_if(NOT is_child) AS pairs")
    )
    join_counts = dict(pair_counts_df.groupBy("subject").agg(F.sum("pairs")).collect())
    return {
        link: join_counts.get(link_index, 0) for link_index, link in enumerate(links)
    }


def child_side_histogram(histogram_df: DataFrame) -> DataFrame:
    """Restrict the histogram to non-null child keys, including orphans and excluding childless parents."""
    child_histogram_df = histogram_df.filter("kind != 'null' AND children > 0")
    return child_histogram_df.groupBy("subject", "children").agg(
        F.expr("sum(keys) AS keys")
    )


def size_summary(histogram_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the exact count, sum, mean, median and maximum per histogram subject, plus ``extra_aggregates``."""
    cumulative_df = histogram_df.selectExpr(
        "*",
        "sum(keys) OVER (PARTITION BY subject ORDER BY children) AS up_to",
        "sum(keys) OVER (PARTITION BY subject) AS total",
    )
    middle_sum_expr = "min(IF(2 * up_to >= total, children, NULL)) + min(IF(2 * up_to > total, children, NULL))"
    return cumulative_df.groupBy("subject").agg(
        F.expr("sum(keys) AS key_count"),
        F.expr("sum(keys * children) AS child_rows"),
        F.expr("sum(keys * children) / sum(keys) AS mean_children"),
        F.expr(f"({middle_sum_expr}) / 2 AS median_children"),
        F.expr("max(children) AS max_children"),
        *extra_aggregates,
    )


def fanout_distribution(
    tables: Tables, foreign_keys: Sequence[ColumnName]
) -> DataFrame:
    """Return the number of key values per child count, and their cumulative share, for each foreign key.

    A column with no values gets a single row with a child count of 0, so the distribution is never empty.
    """
    histogram_df = child_side_histogram(
        size_histogram(family_sizes(tables, foreign_keys))
    )
    default_rows = [(key_index, 0, 1) for key_index in range(len(foreign_keys))]
    return (
        histogram_df.unionByName(
            create_local_df(
                histogram_df.sparkSession,
                default_rows,
                "subject int, children bigint, keys bigint",
            )
        )
        .withColumn("largest", F.expr("max(children) OVER (PARTITION BY subject)"))
        .filter("children > 0 OR largest = 0")
        .selectExpr(
            *label_columns(foreign_keys, "child_table", "child_key"),
            "children AS child_count",
            "keys AS key_count",
            "sum(keys) OVER (PARTITION BY subject ORDER BY children) / sum(keys) OVER (PARTITION BY subject)"
            " AS cumulative_share",
        )
    )


def link_cardinality(
    tables: Tables, links: Sequence[Link], min_uniqueness: float = MIN_UNIQUENESS
) -> DataFrame:
    """Return each link's parent counts, null, orphan and linked row counts, maximum fan-out and cardinality."""
    counts_df = (
        link_histogram(tables, links)
        .groupBy("subject")
        .agg(
            F.expr("sum(keys) FILTER (WHERE kind = 'parent') AS parent_keys"),
            F.expr("sum(keys) FILTER (WHERE children = 0) AS childless_parents"),
            F.expr("sum(children) FILTER (WHERE kind = 'null') AS null_rows"),
            F.expr(
                "sum(keys * children) FILTER (WHERE kind = 'orphan') AS orphan_rows"
            ),
            F.expr(
                "sum(keys * children) FILTER (WHERE kind = 'parent') AS linked_rows"
            ),
            F.expr("max(children) FILTER (WHERE kind = 'parent') AS max_children"),
        )
    )
    is_unique = (
        F.expr("try_divide(parent_keys - childless_parents, linked_rows)")
        >= min_uniqueness
    )
    labelled_df = attach_labels(
        counts_df, child_key_columns(links), CHILD_LABEL_SCHEMA
    ).fillna(0)
    return labelled_df.withColumn(
        "cardinality", F.when(is_unique, "one-to-one").otherwise("many-to-one")
    )


def match_ratios(tables: Tables, links: Sequence[Link]) -> dict[Link, float]:
    """Return the fraction of distinct child keys found in the parent, for each link with non-null child keys."""
    child_histogram_df = link_histogram(tables, links).filter(
        "kind != 'null' AND children > 0"
    )
    ratios = (
        child_histogram_df.groupBy("subject")
        .agg(F.expr("sum(IF(kind = 'parent', keys, 0)) / sum(keys)"))
        .collect()
    )
    return {links[link_index]: ratio for link_index, ratio in ratios}


def find_hot_foreign_keys(
    tables: Tables, columns: Sequence[ColumnName], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows, in a single pass.

    The frequent-items sketch overestimates counts by at most 0.03% of the rows, so there are no false negatives,
    but values just below the threshold may be included.
    """
    top_k = min(MAX_TRACKED_KEYS, 2 * round(1 / min_share))
    return (
        melt(tables, columns, key=as_text)
        .dropna()
        .groupBy("subject")
        .agg(
            F.expr(f"approx_top_k(key, {top_k}, {MAX_TRACKED_KEYS}) AS top"),
            F.expr("count(*) AS filled_rows"),
        )
        .selectExpr(
            *label_columns(columns, "table_name", "column_name"),
            "inline(top) AS (key_value, row_estimate)",
            "filled_rows",
        )
        .filter(F.col("row_estimate") / F.col("filled_rows") >= min_share)
    )
