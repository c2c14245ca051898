"""Fidelity metrics that compare synthetic and real data by column, column pair and link fan-out."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tabletwin.functions.sql import quoted, explode_records
from tabletwin.functions.values import (
    as_number,
    as_text,
    hash_long_text,
    get_column_role,
)
from tabletwin.operators.melting import (
    COLUMN_LABEL_SCHEMA,
    ColumnName,
    ColumnSet,
    melt,
    melt_sets,
)
from tabletwin.operators.ordering import running_totals
from tabletwin.operators.relationships import (
    CHILD_LABEL_SCHEMA,
    child_key_columns,
    link_histogram,
)
from tabletwin.operators.skew import lookup
from tabletwin.runtime import (
    broadcast_if_small,
    materialize,
    get_session,
    create_local_df,
    attach_labels,
)
from tabletwin.schema import Link, RelationalSchema, Tables

SIDES = ("real", "synthetic")
BINS_PER_OCTAVE = 128
SECONDS_PER_BIN = 86_400
ROUNDING_TOLERANCE = 1e-12
MAX_BROADCAST_BINS = 500_000


def counts_by_side(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Return each distinct row of the two DataFrames with its ``real`` and ``synthetic`` occurrence counts."""
    combined = real.withColumn("is_real", F.lit(True)).unionByName(
        synthetic.withColumn("is_real", F.lit(False))
    )
    return combined.groupBy(*real.columns).agg(
        F.expr("count_if(is_real) AS real"),
        F.expr("count_if(NOT is_real) AS synthetic"),
    )


def _bin_sql(field: StructField) -> str:
    """Return SQL for a bounded, non-decreasing bin index: daily for datetimes, log-scale for numbers."""
    value = as_number(field)
    if get_column_role(field.dataType) == "datetime":
        return f"floor({value} / {SECONDS_PER_BIN})"
    return f"IF({value} = 0, 0, int(sign({value})) * (floor(log2(abs({value})) * {BINS_PER_OCTAVE}) + {2**31}))"


def _adaptive_bin_counts(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Count values like :func:`counts_by_side`, collapsing each ``bin`` to one value where that can't affect results.

    The difference between the two CDFs is known at every bin edge, and within a bin is bounded by its row counts.
    A bin is refined into individual values only if it may exceed the largest difference at any edge, or if it
    contains the real minimum or maximum.
    """
    combined = real.withColumn("is_real", F.lit(True)).unionByName(
        synthetic.withColumn("is_real", F.lit(False))
    )
    count_exprs = F.expr("count_if(is_real) AS real"), F.expr(
        "count_if(NOT is_real) AS synthetic"
    )
    running_window = "OVER (PARTITION BY subject ORDER BY bin)"
    total_window = "OVER (PARTITION BY subject)"
    cdf_exprs = []
    for side in SIDES:
        bin_rows = f"nvl2(bin, {side}, 0)"
        cdf_exprs.append(
            f"try_divide(sum({bin_rows}) {running_window} - {bin_rows}, sum({bin_rows}) {total_window}) AS {side}_from"
        )
        cdf_exprs.append(
            f"try_divide(sum({bin_rows}) {running_window}, sum({bin_rows}) {total_window}) AS {side}_to"
        )
    upper_bound = f"greatest(real_to - synthetic_from, synthetic_to - real_from) + {ROUNDING_TOLERANCE}D"
    needs_refinement = f"{upper_bound} >= max(abs(real_to - synthetic_to)) {total_window} OR real > 0 AND (real_from = 0 OR real_to = 1)"
    bins = (
        combined.groupBy("subject", "bin")
        .agg(F.expr("max(value) AS value"), *count_exprs)
        .selectExpr("*", *cdf_exprs)
    )
    bins = materialize(
        bins.withColumn(
            "is_open", F.expr(f"bin IS NOT NULL AND ({needs_refinement}) <=> true")
        )
    )
    bins_to_refine = broadcast_if_small(
        bins.filter("is_open").select("subject", "bin"), MAX_BROADCAST_BINS
    )
    value_counts = (
        combined.join(bins_to_refine, ["subject", "bin"], "left_semi")
        .groupBy("subject", "value", "remainder")
        .agg(*count_exprs)
    )
    return materialize(
        value_counts.union(
            bins.filter("NOT is_open").selectExpr("subject", "value", "0L", *SIDES)
        )
    )


def numeric_similarity(
    real: Tables, synthetic: Tables, columns: Sequence[ColumnName]
) -> DataFrame:
    """Compute each ordered column's exact Kolmogorov-Smirnov distance, rows outside the real range and null rates."""

    def build_remainder_sql(field: StructField) -> str:
        """Return SQL for the rounding error from casting a large integer to a double."""
        column = quoted(field.name)
        return (
            f"{column} - CAST(CAST({column} AS DOUBLE) AS BIGINT)"
            if field.dataType == LongType()
            else "0L"
        )

    values = (
        melt(
            side, columns, bin=_bin_sql, value=as_number, remainder=build_remainder_sql
        )
        for side in (real, synthetic)
    )
    counts = _adaptive_bin_counts(*values).selectExpr(
        "subject",
        "value",
        "remainder",
        *(f"IF(value IS NULL, 0, {side}) AS {side}" for side in SIDES),
        *(f"IF(value IS NULL, {side}, 0) AS {side}_nulls" for side in SIDES),
    )
    cdf_exprs = [f"try_divide({side}_before + {side}, {side}_total)" for side in SIDES]
    out_of_range_sql = "IF(real = 0 AND real_before IN (0, real_total), synthetic, 0)"
    metrics = (
        running_totals(counts, ["value", "remainder"], SIDES, by=["subject"])
        .groupBy("subject")
        .agg(
            F.expr(f"max(abs({cdf_exprs[0]} - {cdf_exprs[1]})) AS ks_distance"),
            F.expr(
                f"sum({out_of_range_sql}) FILTER (WHERE real_total > 0 AND synthetic_total > 0) AS out_of_range_rows"
            ),
            *(
                F.expr(
                    f"try_divide(sum({s}_nulls), sum({s}_nulls + {s})) AS {s}_null_rate"
                )
                for s in SIDES
            ),
        )
    )
    return attach_labels(metrics, columns, COLUMN_LABEL_SCHEMA)


def category_similarity(
    real: Tables, synthetic: Tables, columns: Sequence[ColumnName]
) -> DataFrame:
    """Compute each column's total variation distance and count its real-only and synthetic-only categories.

    The distance treats null as a category.
    """
    synthetic_only_filter = "FILTER (WHERE real = 0 AND value[0] IS NOT NULL)"
    metrics = _total_variation(
        real,
        synthetic,
        [(table, (column,)) for table, column in columns],
        "count_if(synthetic = 0 AND value[0] IS NOT NULL) AS lost_categories",
        f"count(*) {synthetic_only_filter} AS invented_categories",
        f"sum(synthetic) {synthetic_only_filter} AS invented_rows",
    )
    count_columns = ["lost_categories", "invented_categories", "invented_rows"]
    return attach_labels(metrics, columns, COLUMN_LABEL_SCHEMA).fillna(0, count_columns)


def category_pair_similarity(
    real: Tables, synthetic: Tables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the total variation distance for each pair of a table's given columns.

    Also counts the synthetic rows whose value combination never occurs in the real data.
    """
    pairs = [
        (table, pair)
        for table, names in columns.items()
        for pair in itertools.combinations(names, 2)
    ]
    metrics = _total_variation(
        real, synthetic, pairs, "sum(IF(real = 0, synthetic, 0)) AS unseen_rows"
    )
    label_schema = "table_name string, first_column string, second_column string"
    return attach_labels(
        metrics, [(table, *pair) for table, pair in pairs], label_schema
    ).fillna(0, ["unseen_rows"])


def _total_variation(
    real: Tables, synthetic: Tables, column_sets: Sequence[ColumnSet], *more: str
) -> DataFrame:
    def build_combination_sql(*fields: StructField) -> str:
        return f"array({', '.join(hash_long_text(as_text(field)) for field in fields)})"

    counts = counts_by_side(
        *(
            melt_sets(side, column_sets, value=build_combination_sql)
            for side in (real, synthetic)
        )
    )
    totals = counts.groupBy("subject").agg(
        *(F.expr(f"sum({side}) AS {side}_total") for side in SIDES)
    )
    distance_sql = "sum(abs(try_divide(real, real_total) - try_divide(synthetic, synthetic_total))) / 2 AS tv_distance"
    return (
        counts.join(F.broadcast(totals), "subject")
        .groupBy("subject")
        .agg(*map(F.expr, [distance_sql, *more]))
    )


def fanout_similarity(
    real: Tables, synthetic: Tables, links: Sequence[Link]
) -> DataFrame:
    """Compute each link's fraction of childless parents, maximum fan-out and fan-out Kolmogorov-Smirnov distance."""
    real_histogram, synthetic_histogram = (
        link_histogram(side, links).filter("kind = 'parent'")
        for side in (real, synthetic)
    )
    combined = real_histogram.selectExpr(
        "subject", "children", "keys AS real", "0L AS synthetic"
    ).unionByName(
        synthetic_histogram.selectExpr(
            "subject", "children", "0L AS real", "keys AS synthetic"
        )
    )
    running_window = "OVER (PARTITION BY subject ORDER BY children)"
    total_window = "OVER (PARTITION BY subject)"
    cdf_exprs = [
        f"try_divide(sum({side}) {running_window}, sum({side}) {total_window})"
        for side in SIDES
    ]
    metrics = (
        combined.withColumn("gap", F.expr(f"abs({cdf_exprs[0]} - {cdf_exprs[1]})"))
        .groupBy("subject")
        .agg(
            *(
                F.expr(
                    f"try_divide(sum(IF(children = 0, {s}, 0)), sum({s})) AS {s}_childless"
                )
                for s in SIDES
            ),
            *(
                F.expr(f"max(children) FILTER (WHERE {side} > 0) AS {side}_max")
                for side in SIDES
            ),
            F.expr("max(gap) AS ks_distance"),
        )
    )
    return attach_labels(metrics, child_key_columns(links), CHILD_LABEL_SCHEMA)


def scorecard(real: Tables, synthetic: Tables, schema: RelationalSchema) -> DataFrame:
    """Return a ``distance`` from 0 (same distribution) to 1 for every non-key column and every link's fan-out."""
    roles = {
        (t, column): schema.role(t, column)
        for t, struct in schema.tables.items()
        for column in struct.names
    }
    ordered_columns = [
        column for column, role in roles.items() if role in ("numerical", "datetime")
    ]
    categorical_columns = [
        column for column, role in roles.items() if role in ("categorical", "boolean")
    ]
    comparisons = [
        (
            "distribution",
            numeric_similarity,
            ordered_columns,
            ["table_name", "column_name", "ks_distance"],
        ),
        (
            "frequencies",
            category_similarity,
            categorical_columns,
            ["table_name", "column_name", "tv_distance"],
        ),
        (
            "family sizes",
            fanout_similarity,
            schema.links,
            ["child_table", "child_key", "ks_distance"],
        ),
    ]
    scores = create_local_df(
        get_session(real), [], f"aspect string, {COLUMN_LABEL_SCHEMA}, distance double"
    )
    for aspect, compare, subjects, columns in comparisons:
        if subjects:
            scores = scores.union(
                compare(real, synthetic, subjects).select(F.lit(aspect), *columns)
            )
    return scores


def join_parent_measures(
    tables: Tables,
    table: str,
    child_measures: Sequence[str],
    parent_measures: Mapping[Link, str],
) -> DataFrame:
    """Join a table's numeric ``child_measures`` to one measure per parent, averaged over duplicate parent keys."""
    child = tables[table]
    join_keys = [
        f"{as_text(child.schema[link.child_key])} AS _key_{i}"
        for i, link in enumerate(parent_measures)
    ]
    joined = child.selectExpr(
        *join_keys,
        *(
            f"{as_number(child.schema[name])} AS {quoted(name)}"
            for name in child_measures
        ),
    )
    for i, (link, name) in enumerate(parent_measures.items()):
        parent = tables[link.parent_table]
        means = parent.groupBy(
            F.expr(f"{as_text(parent.schema[link.parent_key])} AS _key_{i}")
        ).agg(F.expr(f"avg({as_number(parent.schema[name])}) AS {quoted(name)}"))
        joined = lookup(materialize(joined) if i else joined, means, f"_key_{i}").drop(
            f"_key_{i}"
        )
    return joined


def correlation_similarity(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Compute each side's Pearson correlation for every pair of double columns, using pairwise-complete rows."""
    pairs = list(itertools.combinations(real.columns, 2))
    pair_values_sql = explode_records(
        {"subject": i, "x": quoted(first), "y": quoted(second)}
        for i, (first, second) in enumerate(pairs)
    )
    pearson_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"

    def compute_correlations(df: DataFrame, side: str) -> DataFrame:
        by_pair = df.selectExpr(pair_values_sql).dropna().groupBy("subject")
        correlation_sql = f"IF(min(x) < max(x) AND min(y) < max(y), {pearson_sql}, NULL) AS {side}_correlation"
        return by_pair.agg(F.expr(f"count(*) AS {side}_rows"), F.expr(correlation_sql))

    joined = compute_correlations(real, "real").join(
        compute_correlations(synthetic, "synthetic"), "subject", "full"
    )
    metrics = joined.select(
        "subject",
        "real_rows",
        "synthetic_rows",
        "real_correlation",
        "synthetic_correlation",
    )
    labelled = attach_labels(
        metrics, pairs, "first_column string, second_column string"
    )
    return labelled.fillna(0, ["real_rows", "synthetic_rows"])


def inherited_consistency(
    tables: Tables, link: Link, columns: Sequence[str]
) -> DataFrame:
    """For each column denormalized from the parent, count the linked child rows whose value matches a parent row."""

    def melt_key_values(table: str, key: str) -> DataFrame:
        column_sets = [(table, (key, column)) for column in columns]
        return melt_sets(
            tables,
            column_sets,
            key=lambda field, _: as_text(field),
            value=lambda _, field: as_text(field),
        )

    children = melt_key_values(link.child_table, link.child_key).withColumn(
        "is_child", F.lit(True)
    )
    parents = melt_key_values(link.parent_table, link.parent_key).withColumn(
        "is_child", F.lit(False)
    )
    counts = (
        children.unionByName(parents)
        .filter("key IS NOT NULL")
        .groupBy("subject", "key", "value")
        .agg(
            F.expr("count_if(is_child) AS rows"),
            F.expr("NOT bool_and(is_child) AS in_parent"),
        )
        .groupBy("subject", "key")
        .agg(
            F.expr("IF(bool_or(in_parent), sum(rows), 0) AS linked"),
            F.expr("sum(IF(in_parent, rows, 0)) AS agreeing"),
        )
        .groupBy("subject")
        .agg(
            F.expr("sum(linked) AS linked_rows"),
            F.expr("sum(agreeing) AS agreeing_rows"),
        )
    )
    labelled = attach_labels(
        counts, [(column,) for column in columns], "column_name string"
    ).fillna(0)
    return labelled.withColumn(
        "agreement", F.expr("try_divide(agreeing_rows, linked_rows)")
    )
