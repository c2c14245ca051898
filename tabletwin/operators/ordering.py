"""Running totals, consecutive row numbers and random permutations that avoid a single-partition global sort."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.sql import interval_search_steps
from tabletwin.runtime import materialize, estimate_num_partitions

MAX_BUCKETS = 1 << 18
SHUFFLE_PASSES = 4
# With more steps, a stage's generated code grows too long for the JVM to compile, and runs many times slower.
MAX_SEARCH_STEPS = 6


def with_interval_indexes(
    df: DataFrame, searches: Mapping[str, tuple[Sequence[float], str]]
) -> DataFrame:
    """For each ``name: (starts, value)``, add a column with the index of the last start <= ``value``, or 0 if none."""
    steps = [
        interval_search_steps(starts, value, name)
        for name, (starts, value) in searches.items()
    ]
    if sum(map(len, steps)) > MAX_SEARCH_STEPS:
        return df.withColumns(
            {name: _interval_index(*search) for name, search in searches.items()}
        )
    for level in itertools.zip_longest(*steps):
        df = df.withColumns(
            {name: F.expr(step) for name, step in zip(searches, level) if step}
        )
    return df


def _interval_index(starts: Sequence[float], value: str) -> Column:
    boundaries = np.array(list(starts), float)[1:]

    def find_intervals(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, values.fill_null(-np.inf).to_numpy(), side="right"
            ),
            pa.int32(),
        )

    return F.arrow_udf(find_intervals, "int")(F.expr(f"double({value})"))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_before``, the sum over preceding rows, and ``<weight>_total``, the sum over all rows.

    ``order_by`` must order the rows without ties. Sums are computed per ``by`` group. The number of groups must be
    metadata-sized, such as one per column, but each group may be arbitrarily large.
    """
    bucketed = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_bucket", F.spark_partition_id()
        )
    )
    return _running_totals_by_bucket(
        bucketed, max(1, bucketed.rdd.getNumPartitions()), order_by, weights, by
    )


def running_totals_by_share(
    df: DataFrame, share: str, tiebreaker: str, weight: str, num_rows: int
) -> DataFrame:
    """Compute :func:`running_totals` ordered by ``share``, an expression that is roughly uniform between 0 and 1.

    Knowing the distribution and the approximate ``num_rows`` avoids sampling range bounds and saves a shuffle.
    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    num_buckets = min(MAX_BUCKETS, estimate_num_partitions(df.sparkSession, num_rows))
    bucketed = df.withColumn(
        "_bucket",
        F.expr(f"least(CAST({share} * {num_buckets} AS INT), {num_buckets - 1})"),
    )
    return _running_totals_by_bucket(
        bucketed, num_buckets, [F.expr(share), tiebreaker], [weight], ()
    )


def rank_by_share(
    df: DataFrame, share: str, tiebreaker: str, num_rows: int, rank_col: str
) -> DataFrame:
    """Add a zero-based row number as ``rank_col``, ordered by the uniformly distributed ``share``."""
    totals = running_totals_by_share(
        df.withColumn("_one", F.lit(1)), share, tiebreaker, "_one", num_rows
    )
    return totals.withColumnRenamed("_one_before", rank_col).drop("_one", "_one_total")


def _running_totals_by_bucket(
    df: DataFrame,
    num_buckets: int,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute running sums per ordered bucket, then add the preceding buckets' total (one broadcast row per bucket)."""
    keys = [*by, "_bucket"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        f"{weight}_before": F.sum(weight).over(running_window) - F.col(weight)
        for weight in weights
    }
    if num_buckets == 1:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums |= {
            f"{weight}_total": F.sum(weight).over(full_window) for weight in weights
        }
    else:
        df = df.join(F.broadcast(_bucket_offsets(df, weights, by)), keys)
        sums = {name: F.col(name) + local_sum for name, local_sum in sums.items()}
    return df.repartitionById(num_buckets, "_bucket").withColumns(sums).drop("_bucket")


def _bucket_offsets(
    df: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each bucket's starting offset and group total on the driver, collecting one row per bucket and group."""
    sums = df.groupBy(*by, "_bucket").agg(
        *(F.expr(f"sum({weight}) AS {weight}") for weight in weights)
    )
    buckets = sums.toArrow().to_pandas().sort_values("_bucket")
    groups = buckets.groupby(list(by) or (lambda _: "all"))
    for weight in weights:
        buckets[f"{weight}_before"] = groups[weight].cumsum() - buckets[weight]
        buckets[f"{weight}_total"] = groups[weight].transform("sum")
    return df.sparkSession.createDataFrame(
        pa.table(buckets.drop(columns=list(weights)).reset_index(drop=True))
    )


def permute_numbers(
    df: DataFrame, column: str, size: int | str, draws: RandomDraws
) -> DataFrame:
    """Apply a random permutation to the integers 0 to ``size - 1`` in ``column``, without a shuffle.

    Each pass is a Feistel round on the largest perfect square <= ``size``, followed by a rotation. Both are
    invertible, so there are no collisions. Rows with the same identity in ``draws`` share a permutation and must have
    the same ``size`` if it is a column.
    """
    size = f"greatest(1L, {size})"
    width = f"floor(sqrt({size}))"
    for i in range(SHUFFLE_PASSES):
        left = f"{column} DIV {width}"
        right = f"{column} % {width}"
        shift = f"pmod(xxhash64({draws.bits(f'shift {i}')}, {right}), {width})"
        permuted = f"IF({column} < {width} * {width}, {right} * {width} + ({left} + {shift}) % {width}, {column})"
        df = df.withColumn(
            column,
            F.expr(f"({permuted} + pmod({draws.bits(f'turn {i}')}, {size})) % {size}"),
        )
    return df
