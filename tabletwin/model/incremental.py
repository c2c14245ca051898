"""Category and fan-out distributions that are updated incrementally, without a full refit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.functions.values import as_text
from tabletwin.operators.melting import label_columns, melt
from tabletwin.operators.relationships import size_summary
from tabletwin.runtime import run_concurrently, create_local_df, attach_labels
from tabletwin.sources.store import Part, TableStore

STATE_TABLE_SCHEMAS = {
    "categories": "subject int, value string, rows bigint",
    "keys": "subject int, value string, rows bigint",
    "sizes": "subject int, children bigint, keys bigint",
}
MAX_KEY_RANGES = 64
MAX_KEY_PREFIX_LENGTH = 24


class RunningCounts:
    """Persisted row counts per value for one table's ``categories`` and ``foreign_keys`` columns.

    A merge writes only the batch's delta. Keys are stored sorted, so a merge also skips Parquet pages and files
    outside the batch's key ranges. After any sequence of merges, the counts match those of a single fit on the
    full dataset.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        categories: Sequence[str] = (),
        foreign_keys: Sequence[str] = (),
    ) -> None:
        self.store = TableStore(spark, folder)
        self.columns = {"categories": list(categories), "keys": list(foreign_keys)}
        if self.store.notes.get("columns", self.columns) != self.columns:
            raise ValueError(
                f"{folder} counts other columns: {self.store.notes['columns']}"
            )

    def merge(self, batch_id: str | int, batch_df: DataFrame) -> bool:
        """Merge ``batch_df`` into the counts, or return False if ``batch_id`` was already merged.

        Integer batch IDs must arrive in increasing order.
        """
        merged_ids = self.store.notes.get("deliveries", [])
        last_batch_id = self.store.notes.get("last_number", -1)
        if batch_id in merged_ids or (
            isinstance(batch_id, int) and batch_id <= last_batch_id
        ):
            return False
        category_parts, fanout_parts = run_concurrently(
            self.store.spark,
            lambda: self._merge_categories(batch_df),
            lambda: self._merge_families(batch_df),
        )
        checkpoint = (
            {"last_number": batch_id}
            if isinstance(batch_id, int)
            else {"deliveries": [*merged_ids, batch_id]}
        )
        self.store.commit(
            category_parts | fanout_parts, {"columns": self.columns, **checkpoint}
        )
        return True

    def category_counts(self) -> DataFrame:
        """Return the row count (``rows``) of each non-null ``value`` per ``column_name``."""
        label_exprs = label_columns(
            [(column,) for column in self.columns["categories"]], "column_name"
        )
        return _sum_counts(read_state_table(self.store, "categories")).selectExpr(
            *label_exprs, "value", "rows"
        )

    def size_histogram(self) -> DataFrame:
        """Return the fan-out histogram per ``column_name``: the number of ``keys`` with each ``children`` count."""
        label_exprs = label_columns(
            [(column,) for column in self.columns["keys"]], "column_name"
        )
        return read_state_table(self.store, "sizes").selectExpr(
            *label_exprs, "children", "keys"
        )

    def size_summary(self) -> DataFrame:
        """Return fan-out statistics (count, sum, mean, median and maximum) per ``child_key``."""
        return summarize_fanout(
            read_state_table(self.store, "sizes"), self.columns["keys"]
        )

    def _write_counts(self, table: str, df: DataFrame) -> Part:
        melted_df = melt(
            {"rows": df},
            [("rows", column) for column in self.columns[table]],
            value=as_text,
        )
        counts_df = (
            melted_df.dropna()
            .groupBy("subject", "value")
            .agg(F.expr("count(*) AS rows"))
        )
        return self.store.write(
            table, counts_df.sortWithinPartitions("subject", "value")
        )

    def _merge_categories(self, df: DataFrame) -> dict[str, list[Part]]:
        if not self.columns["categories"]:
            return {}
        return {
            "categories": self.store.with_part(
                "categories", self._write_counts("categories", df), _sum_counts
            )
        }

    def _merge_families(self, df: DataFrame) -> dict[str, list[Part]]:
        if not self.columns["keys"]:
            return {}
        part = self._write_counts("keys", df)
        delta_df = self.store.read_parts([part])
        key_filter = (
            build_key_range_filter(delta_df)
            if "keys" in self.store.parts
            else F.lit(False)
        )
        existing_df = (
            read_state_table(self.store, "keys")
            .filter(key_filter)
            .join(delta_df, ["subject", "value"], "left_semi")
        )
        transitions_df = (
            existing_df.withColumn("before", F.col("rows"))
            .unionByName(delta_df.withColumn("before", F.lit(0)))
            .groupBy("subject", "value")
            .agg(F.expr("sum(before) AS before"), F.expr("sum(rows) AS after"))
        )
        parts = self.store.with_part(
            "keys",
            part,
            lambda keys: _sum_counts(keys).sortWithinPartitions("subject", "value"),
        )
        return {
            "keys": parts,
            "sizes": [write_updated_histogram(self.store, transitions_df)],
        }


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate covering every ``subject`` and ``value`` in ``keys_df``, for Parquet min/max skipping.

    Each subject's values are grouped by the longest prefix that yields at most roughly ``MAX_KEY_RANGES`` groups, so a
    few late-arriving rows don't widen the range of recent keys. Uniformly distributed keys allow no data skipping.
    """
    prefix_counts = (
        F.approx_count_distinct(F.substring("value", 1, n + 1))
        for n in range(MAX_KEY_PREFIX_LENGTH)
    )
    prefix_length = F.size(
        F.filter(
            F.array(*prefix_counts), lambda num_groups: num_groups <= MAX_KEY_RANGES
        )
    )
    prefix_lengths_df = keys_df.groupBy("subject").agg(prefix_length.alias("length"))
    by_prefix = keys_df.join(F.broadcast(prefix_lengths_df), "subject").groupBy(
        "subject", F.left("value", "length")
    )
    ranges = by_prefix.agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    ).collect()
    predicates = (
        (F.col("subject") == row.subject) & F.col("value").between(row.low, row.high)
        for row in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def read_state_table(store: TableStore, table: str) -> DataFrame:
    """Read a table listed in ``STATE_TABLE_SCHEMAS``, or return an empty DataFrame if it doesn't exist yet."""
    return (
        store.read(table)
        if table in store.parts
        else create_local_df(store.spark, [], STATE_TABLE_SCHEMAS[table])
    )


def write_updated_histogram(store: TableStore, transitions_df: DataFrame) -> Part:
    """Write the fan-out histogram with each key in ``transitions_df`` moved from bucket ``before`` to ``after``."""
    delta_df = transitions_df.selectExpr(
        "subject", "explode(map(before, -1L, after, 1L)) AS (children, keys)"
    )
    by_fanout = delta_df.unionByName(read_state_table(store, "sizes")).groupBy(
        "subject", "children"
    )
    histogram_df = by_fanout.agg(F.expr("sum(keys) AS keys"))
    return store.write("sizes", histogram_df.filter("children > 0 AND keys > 0"))


def summarize_fanout(histogram_df: DataFrame, foreign_keys: Sequence[str]) -> DataFrame:
    return attach_labels(
        size_summary(histogram_df), [(key,) for key in foreign_keys], "child_key string"
    ).fillna(0)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("subject", "value").agg(F.expr("sum(rows) AS rows"))
