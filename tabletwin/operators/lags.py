"""Time lags between parent and child rows, such as the time from opening a case to each of its bookings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted, explode_records, string_array
from tabletwin.functions.values import MICROS_PER_DAY, as_join_key, as_micros
from tabletwin.operators.skew import lookup
from tabletwin.runtime import for_each, get_session, create_local_df, union_all
from tabletwin.schema import Link, Tables

LAG_SCHEMA = "link string, child_time string, parent_time string, lag_days bigint, child_rows bigint"


def floor_div_sql(micros: str, unit: int) -> str:
    """Return SQL that floor-divides ``micros`` by ``unit``, rounding negative values down as well."""
    return f"((({micros}) - pmod({micros}, {unit})) DIV {unit})"


def parent_column_alias(link: Link, column: str) -> str:
    """Return the alias used for a parent column once it is joined to the child table."""
    return f"({link.parent_table}: {column})"


def with_parent_times(
    child_df: DataFrame, parent_df: DataFrame, link: Link, time_columns: Sequence[str]
) -> DataFrame:
    """Left join the parent's ``time_columns`` to each child row, using the earliest values for duplicate parent keys.

    Child rows with a hot join key are not shuffled. ``child_df`` is read more than once, so pass a plain scan or a
    materialized DataFrame.
    """
    fk = child_df.schema[link.child_key]
    pk = parent_df.schema[link.parent_key]
    min_times = (
        F.min(quoted(column)).alias(parent_column_alias(link, column))
        for column in time_columns
    )
    lookup_df = parent_df.groupBy(F.expr(f"{as_join_key(pk, fk)} AS _family")).agg(
        *min_times
    )
    return lookup(
        child_df.withColumn("_family", F.expr(as_join_key(fk, pk))),
        lookup_df,
        "_family",
    ).drop("_family")


def time_lag_sql(df: DataFrame, end_col: str, start_col: str, unit: int) -> str:
    """Return SQL for the lag from ``start_col`` to ``end_col``, in units of ``unit`` microseconds.

    The lag counts unit boundaries crossed, so a lag in days is the number of midnights between the two times.
    """
    return "({} - {})".format(
        *(
            floor_div_sql(as_micros(df.schema[column]), unit)
            for column in (end_col, start_col)
        )
    )


def lag_histogram(
    tables: Tables, links: Sequence[Link], time_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count ``child_rows`` by ``lag_days`` for each link and each pair of child and parent ``time_columns``.

    The lag is null for orphaned child rows and when either time is null. Each link requires one join.
    """

    def count_lags(link: Link) -> DataFrame:
        child_cols = time_columns[link.child_table]
        parent_cols = time_columns[link.parent_table]
        joined = with_parent_times(
            tables[link.child_table], tables[link.parent_table], link, parent_cols
        )
        pairs = list(product(child_cols, parent_cols))
        lags = (
            time_lag_sql(
                joined, child, parent_column_alias(link, parent), MICROS_PER_DAY
            )
            for child, parent in pairs
        )
        melted = joined.selectExpr(
            explode_records(
                {"pair": i, "lag_days": days} for i, days in enumerate(lags)
            )
        )
        labels = (F.expr(f"{string_array(names)}[pair]") for names in zip(*pairs))
        return (
            melted.groupBy("pair", "lag_days")
            .count()
            .select(F.lit(link.label), *labels, "lag_days", "count")
        )

    spark = get_session(tables)
    time_links = [
        link
        for link in links
        if time_columns[link.child_table] and time_columns[link.parent_table]
    ]
    empty_df = create_local_df(spark, [], LAG_SCHEMA)
    return union_all(
        [
            empty_df,
            *(
                df.toDF(*empty_df.columns)
                for df in for_each(spark, time_links, count_lags).values()
            ),
        ]
    )
