"""Marginal distributions for string and boolean columns of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabletwin.functions.sql import long_array, explode_records, string_array
from tabletwin.functions.values import finite
from tabletwin.model import scores
from tabletwin.operators.expansion import fits_broadcast, join_intervals
from tabletwin.operators.exposure import MIN_VALUE_FREQUENCY
from tabletwin.operators.melting import ColumnName, ColumnSet, label_columns
from tabletwin.operators.ordering import running_totals
from tabletwin.runtime import materialize, get_session, create_local_df, union_all
from tabletwin.schema import Tables

MAX_INLINE_CATEGORIES = 256
MAX_INLINE_BYTES = 256
MAX_BROADCAST_SCORES = 1_000_000
SHAPE_CELLS = 256
# A frequent category covers at least 1 / MAX_FREQUENT of the non-null rows. Short frequent ones are always broadcast.
MAX_FREQUENT = 10_000
PARTITION_ID_SHIFT = 33
# A table with this column is pre-aggregated: the column holds the number of source rows each row represents.
MULTIPLICITY = "_multiplicity"
DICTIONARY_SCHEMA = "subject int, category string, frequency bigint, start bigint"


@dataclass(frozen=True)
class CategoryMarginal:
    """Summary statistics for a column's category dictionary. The full dictionary stays in Spark.

    ``subject`` identifies the column's entries in the dictionary. ``mean_bytes`` is the mean category size, averaged
    over entries or over rows, whichever is larger. ``values`` is set when the dictionary is small enough to inline, so
    scoring and sampling need no join. ``counts`` then holds the row count of each category; otherwise it holds the row
    counts of a few hundred buckets of consecutive entries. ``rare_rows`` is the number of rows whose category occurs
    fewer than ``MIN_VALUE_FREQUENCY`` times.
    """

    subject: int
    rows: int
    filled: int
    categories: int
    mean_bytes: int
    counts: list[int]
    values: list[str] | None
    rare_rows: int = 0

    @property
    def null_rate(self) -> float:
        return (self.rows - self.filled) / max(1, self.rows)

    @property
    def is_mostly_frequent(self) -> bool:
        """Whether over half of the rows are null or have a category that spans several equal-frequency buckets."""
        frequent_rows = sum(
            count for count in self.counts if count * SHAPE_CELLS > 2 * self.filled
        )
        return 2 * (self.filled - frequent_rows) < self.rows

    def quantiles(self, probabilities: np.ndarray) -> np.ndarray:
        """Map each probability to an index into ``values``, or to a cumulative row offset if not inlined."""
        offsets = np.minimum(np.floor(probabilities * self.filled), self.filled - 1)
        return (
            offsets
            if self.values is None
            else np.searchsorted(np.cumsum(self.counts), offsets, side="right")
        )


def _is_frequent(marginal: CategoryMarginal) -> str:
    return f"frequency * {MAX_FREQUENT} >= {marginal.filled}"


def with_category(
    rows: DataFrame,
    quantile_sql: str,
    dictionary: DataFrame,
    marginal: CategoryMarginal,
    allow_rescan: bool = False,
) -> tuple[DataFrame, str]:
    """Return the numbered rows and a SQL expression over them for the category at ``quantile_sql``.

    ``quantile_sql`` evaluates to one of the marginal's quantiles or to null. With ``allow_rescan``, ``rows`` may be
    read twice so that rows that sampled null or a frequent category skip the shuffle join with the dictionary.
    """
    if marginal.values is not None:
        return rows, f"get({string_array(marginal.values)}, int({quantile_sql}))"
    output_col = f"_category_{marginal.subject}"
    entries_df = dictionary.where(f"subject = {marginal.subject}")

    def join_categories(
        df: DataFrame, lookup_df: DataFrame, count: int, row_bytes: int
    ) -> DataFrame:
        intervals_df = lookup_df.selectExpr(
            f"category AS {output_col}", "start AS _start", "frequency AS _size"
        )
        # Null join keys would all be shuffled to one task, so give each a unique value that matches no category.
        keyed_df = df.withColumn(
            "_ticket", F.expr(f"coalesce(bigint({quantile_sql}), -1 - _row)")
        )
        sizes = {"total": marginal.filled, "count": count, "row_bytes": row_bytes}
        return join_intervals(
            keyed_df, "_ticket", intervals_df, "_start", "_size", **sizes
        ).drop("_ticket")

    full_lookup = entries_df, marginal.categories, marginal.mean_bytes
    if not allow_rescan or fits_broadcast(marginal.categories, marginal.mean_bytes):
        return join_categories(rows, *full_lookup), output_col
    frequent_df = entries_df.where(
        f"{_is_frequent(marginal)} AND octet_length(category) <= {MAX_INLINE_BYTES}"
    )
    rows = join_categories(rows, frequent_df, MAX_FREQUENT, MAX_INLINE_BYTES)
    is_resolved = f"isnull({output_col}) = isnull({quantile_sql})"
    return (
        rows.where(is_resolved).unionByName(
            join_categories(
                rows.where(f"NOT {is_resolved}").drop(output_col), *full_lookup
            )
        ),
        output_col,
    )


def category_index_sql(category: str, marginal: CategoryMarginal) -> str:
    """Return SQL for a category's zero-based index in an inline dictionary."""
    return f"(int(array_position({string_array(marginal.values)}, {category})) - 1)"


def score_or_digest_sql(category: str, marginal: CategoryMarginal) -> str:
    """Return SQL for a category's integer normal score if the dictionary is inline, or else its hashed join key."""
    if marginal.values is None:
        return f"IF({category} IS NULL, NULL, xxhash64({category}))"
    return f"int(get({long_array(scores.integer_scores(marginal.counts))}, {category_index_sql(category, marginal)}))"


def join_scores(
    rows: DataFrame, marginals: Mapping[str, CategoryMarginal], dictionary: DataFrame
) -> DataFrame:
    """Replace the category hashes in each column named in ``marginals`` with the categories' scores.

    Small dictionaries are broadcast. For large ones, the frequent entries are broadcast and only the unmatched rows are
    shuffled, which avoids skew from nulls and common categories.
    """

    def join_score(
        df: DataFrame, hash_col: str, predicate: str, hint: str
    ) -> DataFrame:
        entries_df = dictionary.where(
            f"subject = {marginals[hash_col].subject} AND {predicate}"
        ).selectExpr(
            f"xxhash64(category) AS {hash_col}",
            f"(start + frequency / 2) / {marginals[hash_col].filled} AS share",
        )
        return df.join(
            entries_df.selectExpr(
                hash_col, f"{scores.normal_score_sql('share')} AS _score"
            ).hint(hint),
            hash_col,
            "left",
        )

    is_shuffled = False
    for hash_col, marginal in marginals.items():
        if marginal.categories <= MAX_BROADCAST_SCORES:
            scored_df = join_score(rows, hash_col, "true", "broadcast")
        else:
            scored_df = join_score(
                materialize(rows) if is_shuffled else rows,
                hash_col,
                _is_frequent(marginal),
                "broadcast",
            )
            is_resolved = f"isnull(_score) = isnull({hash_col})"
            is_shuffled = True
            infrequent_df = join_score(
                scored_df.where(f"NOT {is_resolved}").drop("_score"),
                hash_col,
                "true",
                "merge",
            )
            scored_df = scored_df.where(is_resolved).unionByName(infrequent_df)
        rows = scored_df.selectExpr(
            *(
                f"_score AS {hash_col}" if column == hash_col else column
                for column in rows.columns
            )
        )
    return rows


def encode(*fields: StructField) -> str:
    """Return SQL that encodes a column as a category. Multiple columns become one JSON array, nulls included."""
    string_exprs = [f"CAST({finite(field)} AS STRING)" for field in fields]
    return (
        string_exprs[0]
        if len(string_exprs) == 1
        else f"to_json(array({', '.join(string_exprs)}))"
    )


def decode(category: str, fields: Sequence[StructField]) -> list[str]:
    """Return SQL expressions that decode ``category`` into its source columns, reversing :func:`encode`."""
    string_exprs = (
        [f"from_json({category}, 'array<string>')[{i}]" for i in range(len(fields))]
        if fields[1:]
        else [category]
    )
    return [
        f"CAST({expr} AS {field.dataType.simpleString()})"
        for expr, field in zip(string_exprs, fields)
    ]


def _count_categories(tables: Tables, column_sets: Sequence[ColumnSet]) -> DataFrame:
    """Compute ``rows`` and ``frequency`` for each category. Nulls get their own row, with a frequency of 0."""

    def unpivot(table: str, df: DataFrame) -> DataFrame:
        records = [
            {
                "subject": subject,
                "category": encode(*(df.schema[column] for column in columns)),
            }
            for subject, (source_table, columns) in enumerate(column_sets)
            if source_table == table
        ]
        return df.selectExpr(
            explode_records(records),
            f"{MULTIPLICITY if MULTIPLICITY in df.columns else '1L'} AS rows",
        )

    values_df = union_all(unpivot(table, tables[table]) for table in dict(column_sets))
    counts_df = values_df.groupBy("subject", "category").agg(
        F.expr("sum(rows) AS rows")
    )
    return counts_df.selectExpr("*", "IF(category IS NULL, 0, rows) AS frequency")


def category_intervals(tables: Tables, columns: Sequence[ColumnName]) -> DataFrame:
    """Return each category with its ``frequency`` and its cumulative probability interval within [0, 1]."""
    counts_df = _count_categories(
        tables, [(table, (column,)) for table, column in columns]
    )
    cumulative_df = running_totals(
        counts_df,
        [F.desc("frequency"), "category"],
        ["rows", "frequency"],
        by=["subject"],
    )
    return cumulative_df.where("category IS NOT NULL").selectExpr(
        *label_columns(columns, "table_name", "column_name"),
        "category",
        "frequency",
        "frequency_before / frequency_total AS lower_bound",
        "(frequency_before + frequency) / frequency_total AS upper_bound",
        "(rows_total - frequency_total) / rows_total AS null_rate",
    )


def fit_categories(
    tables: Tables, column_sets: Sequence[ColumnSet]
) -> tuple[dict[ColumnSet, CategoryMarginal], DataFrame]:
    """Fit all ``column_sets`` together and return their marginals and a dictionary with ``DICTIONARY_SCHEMA``.

    Strings are shuffled twice: once to count them, and once to sort by descending frequency and then code point. Within
    a run of equal frequencies, an entry's start offset is derived from its position. Only the runs are collected, and
    n rows have fewer than sqrt(2n) distinct frequencies.
    """
    spark = get_session(tables)
    if not column_sets:
        return {}, create_local_df(spark, [], DICTIONARY_SCHEMA)
    sorted_df = _count_categories(tables, column_sets).orderBy(
        "subject", F.desc("frequency"), "category"
    )
    sorted_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("part", F.shiftright("place", PARTITION_ID_SHIFT))
    run_keys = ["subject", "frequency", "part"]
    runs = sorted_df.groupBy(*run_keys).agg(
        F.expr("min(place) AS first_place"),
        F.expr("count(category) AS entries"),
        F.expr("sum(rows) AS rows"),
        F.expr("sum(octet_length(category)) AS bytes"),
        F.expr("max(octet_length(category)) AS longest"),
    )
    runs = runs.toArrow().to_pandas().sort_values("first_place")
    runs["first_start"] = runs.groupby("subject")["rows"].cumsum() - runs["rows"]
    runs_by_subject = [
        runs[runs["subject"] == subject] for subject in range(len(column_sets))
    ]
    inline_values = {
        subject: []
        for subject, subject_runs in enumerate(runs_by_subject)
        if subject_runs["entries"].sum() <= MAX_INLINE_CATEGORIES
        and not (subject_runs["longest"] > MAX_INLINE_BYTES).any()
    }
    entries_df = sorted_df.where("category IS NOT NULL")
    inline_df = entries_df.where(F.col("subject").isin(list(inline_values))).select(
        "place", "subject", "category"
    )
    for _, subject, category in sorted(inline_df.collect()):
        inline_values[subject].append(category)
    run_starts = runs[[*run_keys, "first_place", "first_start"]].itertuples(index=False)
    run_starts = create_local_df(
        spark,
        run_starts,
        "subject int, frequency long, part long, first_place long, first_start long",
    )
    dictionary = entries_df.join(F.broadcast(run_starts), run_keys).selectExpr(
        "subject",
        "category",
        "frequency",
        "first_start + (place - first_place) * frequency AS start",
    )
    return {
        column_sets[i]: _build_marginal(i, subject_runs, inline_values.get(i))
        for i, subject_runs in enumerate(runs_by_subject)
    }, dictionary


def _build_marginal(
    subject: int, runs: pd.DataFrame, values: list[str] | None
) -> CategoryMarginal:
    row_count = int(runs["rows"].sum())
    runs = runs[runs["frequency"] > 0]
    non_null_count = int(runs["rows"].sum())
    category_count = int(runs["entries"].sum())
    if not non_null_count:
        return CategoryMarginal(subject, row_count, 0, 0, 0, [], [])
    frequencies = runs["frequency"].to_numpy()
    run_starts = runs["first_start"].to_numpy()
    if values is None:
        offsets = np.arange(SHAPE_CELLS) * non_null_count // SHAPE_CELLS
        run_indexes = np.searchsorted(run_starts, offsets, side="right") - 1
        counts = np.diff(
            [
                *np.unique(
                    offsets
                    - (offsets - run_starts[run_indexes]) % frequencies[run_indexes]
                ),
                non_null_count,
            ]
        )
    else:
        counts = np.repeat(frequencies, runs["entries"])
    mean_bytes = int(
        max(
            runs["bytes"].sum() / category_count,
            runs["bytes"] @ frequencies / non_null_count,
        )
    )
    rare_rows = int(runs["rows"][frequencies < MIN_VALUE_FREQUENCY].sum())
    return CategoryMarginal(
        subject,
        row_count,
        non_null_count,
        category_count,
        mean_bytes,
        counts.tolist(),
        values,
        rare_rows,
    )
