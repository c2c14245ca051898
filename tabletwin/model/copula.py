"""Gaussian copulas that model the correlations between the normal scores of a table's columns."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import as_number, is_ordered, get_column_role
from tabletwin.model import categorical, scores
from tabletwin.model.categorical import CategoryMarginal, fit_categories
from tabletwin.model.numeric import NumericMarginal, fit_numeric
from tabletwin.operators.ordering import with_interval_indexes
from tabletwin.runtime import (
    run_concurrently,
    get_session,
    create_local_df,
    spread,
    union_all,
)
from tabletwin.schema import Tables

# Prefixes of the non-score columns: the row's band (a bucket index below MAX_BANDS), an integer row weight, and an
# integer that is only summed.
BAND_PREFIX, WEIGHT_PREFIX, SUMMAND_PREFIX = NO_SCORE = "band_", "weight_", "summand_"
MAX_BANDS = 256


@dataclass(frozen=True)
class Variable:
    """One dimension of a copula: a column, or a group of columns restricted to combinations seen in the real data.

    If ``always_drawn`` is set, every generated row gets a value, regardless of nulls in the real data.
    """

    columns: tuple[str, ...]
    marginal: NumericMarginal | CategoryMarginal
    always_drawn: bool = False


class Moments(NamedTuple):
    """Per-variable means and standard deviations, with pairwise non-null row counts and correlations."""

    mean: np.ndarray
    deviation: np.ndarray
    pair_rows: np.ndarray
    correlation: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.correlation * np.outer(self.deviation, self.deviation)


class BandMeans(NamedTuple):
    """Non-null row counts and mean scores, as arrays with one row per band and one column per variable."""

    rows: np.ndarray
    mean: np.ndarray


class ScoreSummary(NamedTuple):
    """A DataFrame's moments, means per band column, moments per weight column and total per summand column."""

    moments: Moments
    by_band: list[BandMeans]
    weighted: list[Moments]
    sums: np.ndarray


def fit_variables(
    tables: Tables, column_groups: Mapping[str, Sequence[tuple[str, ...]]]
) -> tuple[dict[str, list[Variable]], DataFrame]:
    """Fit the marginals of all tables together. Return each table's variables and the shared category dictionary."""
    column_sets = [
        (table, columns)
        for table, groups in column_groups.items()
        for columns in groups
    ]
    types = {
        (table, column): tables[table].schema[column].dataType
        for table, columns in column_sets
        for column in columns
    }
    for (table, column), data_type in types.items():
        if get_column_role(data_type) == "unsupported":
            raise ValueError(
                f"{table}.{column} is {data_type.simpleString()}, which can't be modelled"
            )
    numeric_columns = [
        (table, *columns)
        for table, columns in column_sets
        if not columns[1:] and is_ordered(types[table, columns[0]])
    ]
    categorical_sets = [
        (table, columns)
        for table, columns in column_sets
        if (table, *columns) not in numeric_columns
    ]
    numeric_marginals, (category_marginals, dictionary) = run_concurrently(
        get_session(tables),
        lambda: fit_numeric(tables, numeric_columns),
        lambda: fit_categories(tables, categorical_sets),
    )
    marginals = {
        (table, (column,)): marginal
        for (table, column), marginal in numeric_marginals.items()
    } | category_marginals
    return {
        table: [Variable(c, marginals[table, c]) for c in groups]
        for table, groups in column_groups.items()
    }, dictionary


def with_scores(
    df: DataFrame,
    variables: Sequence[Variable],
    dictionary: DataFrame | None,
    *extra_exprs: str,
) -> DataFrame:
    """Select the variables' integer normal scores as ``score_0``, ``score_1``, ..., along with ``extra_exprs``.

    Each category has its own score. Scores from large dictionaries are joined on a hash of the category.
    """
    value_exprs = []
    numeric_marginals = {}
    lookup_marginals = {}
    for i, variable in enumerate(variables):
        name, marginal, fields = (
            f"score_{i}",
            variable.marginal,
            [df.schema[column] for column in variable.columns],
        )
        if isinstance(marginal, NumericMarginal):
            value_exprs.append(f"{as_number(*fields)} AS {name}")
            numeric_marginals[name] = marginal
        else:
            value_exprs.append(
                f"{categorical.score_or_digest_sql(categorical.encode(*fields), marginal)} AS {name}"
            )
            lookup_marginals |= {name: marginal} if marginal.values is None else {}
    scored_df = df.selectExpr(*value_exprs, *extra_exprs)
    bucket_specs = {
        f"{name}_cell": (marginal.lows, name)
        for name, marginal in numeric_marginals.items()
    }
    score_exprs = {
        name: F.expr(marginal.score(name, f"{name}_cell"))
        for name, marginal in numeric_marginals.items()
    }
    scored_df = (
        with_interval_indexes(
            spread(scored_df) if value_exprs else scored_df, bucket_specs
        )
        .withColumns(score_exprs)
        .drop(*bucket_specs)
    )
    return categorical.join_scores(scored_df, lookup_marginals, dictionary)


def score_moments(scored_tables: Tables) -> dict[str, ScoreSummary]:
    """Compute summary statistics for DataFrames of integer scores in a single job.

    Undefined correlations are 0. Tasks use matrix multiplication, replacing 4k^2 aggregate expressions for k columns.
    """
    layouts = [_cross_product_shapes(df.columns) for df in scored_tables.values()]
    partial_sums = [
        df.mapInArrow(_cross_products, "cell int, total bigint").withColumn(
            "frame", F.lit(frame_index)
        )
        for frame_index, df in enumerate(scored_tables.values())
        if df.columns
    ]
    sums = [np.zeros(sum(map(math.prod, shapes)), object) for shapes in layouts]
    if partial_sums:
        totals_df = (
            union_all(partial_sums)
            .groupBy("frame", "cell")
            .agg(F.expr("sum(CAST(total AS DECIMAL(38, 0)))"))
        )
        for frame_index, cell_index, total in zip(
            *(column.to_pylist() for column in totals_df.toArrow().columns)
        ):
            sums[frame_index][cell_index] = int(total)

    def build_summary(
        flat_sums: np.ndarray, shapes: Sequence[tuple[int, ...]]
    ) -> ScoreSummary:
        parts = np.split(flat_sums, np.cumsum(list(map(math.prod, shapes)))[:-1])
        products, by_band, summands = (
            part.reshape(shape) for part, shape in zip(parts, shapes)
        )
        scale = scores.SCORE_SCALE
        means = [
            BandMeans(counts, score_sums / np.maximum(counts, 1) / scale)
            for counts, score_sums in by_band.astype(float)
        ]
        return ScoreSummary(
            _compute_moments(products[0]),
            means,
            list(map(_compute_moments, products[1:])),
            summands.astype(float),
        )

    return dict(zip(scored_tables, map(build_summary, sums, layouts)))


def _cross_product_shapes(columns: Sequence[str]) -> list[tuple[int, ...]]:
    """Return the shapes of the three arrays that :func:`_cross_products` flattens and concatenates."""
    num_bands, num_weights, num_summands = (
        sum(column.startswith(prefix) for column in columns) for prefix in NO_SCORE
    )
    num_scores = len(columns) - num_bands - num_weights - num_summands
    return [
        (1 + num_weights, 4, num_scores, num_scores),
        (num_bands, 2, MAX_BANDS, num_scores),
        (num_summands,),
    ]


def _cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((), np.int64)
    for batch in batches:
        names = batch.schema.names
        bands, weights, summands = (
            [
                batch[name].fill_null(0).to_numpy()
                for name in names
                if name.startswith(prefix)
            ]
            for prefix in NO_SCORE
        )
        score_columns = [batch[name] for name in names if not name.startswith(NO_SCORE)]
        values = np.stack(
            [
                column.cast(pa.float64()).to_numpy(zero_copy_only=False)
                for column in score_columns
            ]
        )
        not_null, values = np.isfinite(values).astype(float), np.nan_to_num(values)
        sums = []
        for weight in [1, *weights]:
            sums += [
                np.vstack([not_null, values, values**2]) @ (not_null * weight).T,
                values @ (values * weight).T,
            ]
        for band in bands:
            sums += [
                np.transpose([np.bincount(band, row, MAX_BANDS) for row in part])
                for part in (not_null, values)
            ]
        totals = totals + np.concatenate(
            [
                np.ravel(part).astype(np.int64)
                for part in [*sums, *map(np.sum, summands)]
            ]
        )
    nonzero_indexes = np.flatnonzero(totals)
    yield pa.record_batch(
        {
            "cell": nonzero_indexes.astype(np.int32),
            "total": totals.ravel()[nonzero_indexes],
        }
    )


def _compute_moments(sums: np.ndarray) -> Moments:
    counts, score_sums, square_sums, product_sums = sums
    scaled_std = np.sqrt((counts * square_sums - score_sums**2).astype(float).clip(0))
    scale = scaled_std * scaled_std.T
    correlation = (counts * product_sums - score_sums * score_sums.T).astype(
        float
    ) / np.where(scale > 0, scale, np.inf)
    np.fill_diagonal(correlation, 1.0)
    divisor = np.maximum(1, counts.diagonal().astype(float)) * scores.SCORE_SCALE
    mean = score_sums.diagonal().astype(float) / divisor
    std = scaled_std.diagonal() / divisor
    return Moments(mean, std, counts.astype(np.int64), np.clip(correlation, -1, 1))


def score_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of the normal scores used for fitting, for each ordered pair of ``columns``."""
    variables, dictionary = fit_variables(
        {"table": df}, {"table": [(column,) for column in columns]}
    )
    moments = score_moments({"table": with_scores(df, variables["table"], dictionary)})[
        "table"
    ].moments
    return create_local_df(
        df.sparkSession,
        [
            (first, second, moments.pair_rows[i, j], moments.correlation[i, j])
            for i, first in enumerate(columns)
            for j, second in enumerate(columns)
        ],
        "first_column string, second_column string, pair_rows bigint, correlation double",
    )


def covariance_factor(covariance: np.ndarray) -> np.ndarray:
    """Return F such that ``F @ F.T`` is the nearest positive semidefinite matrix; pairwise estimates may not be PSD."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))


def nearest_covariance(covariance: np.ndarray) -> np.ndarray:
    factor = covariance_factor(covariance)
    return factor @ factor.T


def nearest_correlation(covariance: np.ndarray) -> np.ndarray:
    """Return a valid correlation matrix that approximates the off-diagonal entries of ``covariance``."""
    clipped = np.clip(covariance, -1, 1)
    np.fill_diagonal(clipped, 1.0)
    psd_matrix = nearest_covariance(clipped)
    return psd_matrix / np.sqrt(np.outer(psd_matrix.diagonal(), psd_matrix.diagonal()))
