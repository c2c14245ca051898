"""Model the dependence of child rows on their parents.

Starting from the leaf tables, each parent row is extended with its child count, the mean of each child score and the
standard deviation of the numeric and temporal ones. One copula is fitted to the extended rows. A generated parent then
has an *effect* per link, which sets the location and scale of its children's scores. Within-family variance is
estimated directly from siblings, so it stays accurate even when few parents have more than one child.

A copula weights all parents equally, so it can't capture an outlier such as a parent with a third of all children.
The model therefore also stores the mean of every parameter per family-size band.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_join_key, as_number
from tabletwin.model import copula, scores
from tabletwin.model.copula import BandMeans, Moments, ScoreSummary, Variable
from tabletwin.model.families import Families
from tabletwin.model.numeric import NumericMarginal
from tabletwin.operators.skew import lookup, aggregate_by_key
from tabletwin.runtime import for_each, materialize, get_session
from tabletwin.schema import Link, Tables, levels

# Limits the tie correction for nearly constant columns to avoid amplifying their noise.
MIN_SIGNAL = 0.3
# Weight of the prior that siblings are uncorrelated, as a pseudo-count of real siblings.
PRIOR_SIBLINGS = 4
# Components with less than this fraction of the largest variance are ignored when regressing on a parent.
COLLINEARITY_THRESHOLD = 0.02
# Dividing by n minus this offset makes the standard deviation of n normal values unbiased to within 4%.
DEVIATION_OFFSET = 1.4
EPSILON = 1e-12


class SiblingCovariance(NamedTuple):
    """Covariance of the latent normal variables shared by real siblings on one link.

    ``shared`` is the measured part of the covariance. ``doubt`` is the uncertainty per variable: 1 when there are no
    siblings, approaching 0 as their number grows.
    """

    shared: np.ndarray
    doubt: np.ndarray


class Copula(NamedTuple):
    """Fitted dependence structure of a table.

    ``parameters`` names the dimensions: the table's variables, then a family size per child link, then per child link
    the means of all child parameters and the standard deviations of the numeric (``scattered``) ones. ``observed``
    holds the moments of the real scores, and ``covariance`` describes the latent normal variables. ``gains`` correct
    each score for attenuation caused by ties. For each child link, ``by_size`` holds the parameter means per
    family-size band and ``kinships`` holds the sibling covariance.
    """

    parameters: list[str]
    gains: list[float]
    scattered: list[int]
    observed: Moments
    covariance: np.ndarray
    by_size: list[BandMeans]
    kinships: list[SiblingCovariance]

    def to_json(self) -> dict[str, Any]:
        return self._asdict() | {
            "observed": [array.tolist() for array in self.observed],
            "covariance": self.covariance.tolist(),
            "by_size": [[array.tolist() for array in means] for means in self.by_size],
            "kinships": [
                [array.tolist() for array in sibling_cov]
                for sibling_cov in self.kinships
            ],
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Copula:
        num_params = len(data["parameters"])
        arrays = {
            "observed": Moments(*map(np.array, data["observed"])),
            "covariance": np.reshape(data["covariance"], (num_params, num_params)),
            "by_size": [
                BandMeans(*np.reshape(means, (2, -1, num_params)))
                for means in data["by_size"]
            ],
            "kinships": [
                SiblingCovariance(
                    np.reshape(cov, [len(uncertainty)] * 2), np.array(uncertainty)
                )
                for cov, uncertainty in data["kinships"]
            ],
        }
        return cls(**{**data, **arrays})


class EffectIndices(NamedTuple):
    """Index ranges of a child link's ``means`` and ``deviations`` within the parent's parameters."""

    means: slice
    deviations: slice

    @property
    def whole(self) -> slice:
        return slice(self.means.start, self.deviations.stop)


def join_child_aggregates(
    parent_df: DataFrame,
    parent_key: str,
    child_df: DataFrame,
    child_key: str,
    count_col: str,
    aggregates: Mapping[str, str],
    parent_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join the child count (as ``count_col``) and the named SQL ``aggregates`` over the children to each parent row.

    ``parent_keys_df`` is an optional source of the ``parent_key`` column that is cheaper to compute than ``parent_df``.
    """
    parent_field = parent_df.schema[parent_key]
    child_field = child_df.schema[child_key]
    linked_df = child_df.selectExpr(
        "*", f"{as_join_key(child_field, parent_field)} AS _family"
    ).filter("_family IS NOT NULL")
    agg_exprs = (F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    agg_df = aggregate_by_key(
        linked_df, "_family", F.expr(f"count(*) AS {count_col}"), *agg_exprs
    )
    join_key_expr = f"{as_join_key(parent_field, child_field)} AS _family"
    keys_df = (parent_df if parent_keys_df is None else parent_keys_df).selectExpr(
        join_key_expr
    )
    return (
        lookup(
            parent_df.selectExpr("*", join_key_expr), agg_df, "_family", keys=keys_df
        )
        .drop("_family")
        .fillna(0, [count_col])
    )


def mean_and_stddev_aggregates(
    child_df: DataFrame, columns: Sequence[str]
) -> dict[str, str]:
    """Build ``<column>_mean`` and ``<column>_sd`` aggregates over finite values for :func:`join_child_aggregates`."""
    aggregates = {}
    for column in columns:
        value = as_number(child_df.schema[column])
        aggregates[f"{column}_mean"] = f"avg({value})"
        aggregates[f"{column}_sd"] = (
            f"IF(min({value}) = max({value}), 0D, stddev_pop({value}))"
        )
    return aggregates


def get_effect_indices(
    table: str, links: Sequence[Link], copulas: Mapping[str, Copula], offset: int
) -> dict[Link, EffectIndices]:
    """Return the effect indices for each child link of ``table``, starting at parameter index ``offset``."""
    effects = {}
    for link in (link for link in links if link.parent_table == table):
        child = copulas[link.child_table]
        means_end = offset + len(child.parameters)
        effects[link] = EffectIndices(
            slice(offset, means_end), slice(means_end, means_end + len(child.scattered))
        )
        offset = effects[link].deviations.stop
    return effects


def fit_copulas(
    tables: Tables,
    variables: Mapping[str, Sequence[Variable]],
    dictionary: DataFrame,
    fanouts: Mapping[Link, Families],
) -> dict[str, Copula]:
    """Fit a copula per table, extended along the links in ``fanouts``. With no links, tables are independent."""
    spark, bottom_up_levels, extended_tables = (
        get_session(tables),
        levels(tables, list(fanouts))[::-1],
        {},
    )
    key_exprs = {table: [] for table in tables}
    for i, link in enumerate(fanouts):
        key_exprs[link.child_table].append(f"{quoted(link.child_key)} AS key_{i}")
        key_exprs[link.parent_table].append(f"{quoted(link.parent_key)} AS key_{i}")
    scored_tables = for_each(
        spark,
        tables,
        lambda t: copula.with_scores(
            tables[t], variables[t], dictionary, *key_exprs[t]
        ),
    )

    def extend_table(table: str) -> DataFrame:
        return _build_extended_table(
            table,
            scored_tables[table],
            tables[table].selectExpr(*key_exprs[table]),
            variables,
            fanouts,
            extended_tables,
        )

    for level in bottom_up_levels:
        extended_tables |= for_each(spark, level, extend_table)
    summaries = copula.score_moments(
        {table: df.drop(*_keys(df)) for table, df in extended_tables.items()}
    )

    copulas: dict[str, Copula] = {}
    for table in itertools.chain.from_iterable(bottom_up_levels):
        child_fanouts = {
            link: fanout
            for link, fanout in fanouts.items()
            if link.parent_table == table
        }
        copulas[table] = _build_copula(
            table, variables[table], child_fanouts, summaries[table], copulas
        )
    return copulas


def _get_numeric_indices(variables: Sequence[Variable]) -> list[int]:
    return [
        i
        for i, variable in enumerate(variables)
        if isinstance(variable.marginal, NumericMarginal)
    ]


def _build_copula(
    table: str,
    variables: Sequence[Variable],
    child_fanouts: Mapping[Link, Families],
    summary: ScoreSummary,
    copulas: Mapping[str, Copula],
) -> Copula:
    """Build a table's copula by estimating the latent normal covariance from its score moments."""
    names = ["+".join(variable.columns) for variable in variables] + [
        f"count({link.child})" for link in child_fanouts
    ]
    bin_counts = [variable.marginal.counts for variable in variables] + [
        fanout.parents for fanout in child_fanouts.values()
    ]
    gains = [1 / max(MIN_SIGNAL, scores.signal(counts)) for counts in bin_counts]
    for link in child_fanouts:
        child = copulas[link.child_table]
        names += [f"mean({link.child}: {name})" for name in child.parameters]
        names += [f"sd({link.child}: {child.parameters[i]})" for i in child.scattered]
        gains += child.gains + [1.0] * len(child.scattered)

    parent_block = slice(0, len(bin_counts))
    observed = summary.moments
    pooled_sums = summary.sums.reshape(-1, 2)
    covariance = observed.covariance * np.outer(gains, gains)
    sibling_covs = []
    covariance[parent_block, parent_block] = copula.nearest_correlation(
        covariance[parent_block, parent_block]
    )
    for (link, effect), weighted_moments in zip(
        get_effect_indices(
            table, list(child_fanouts), copulas, parent_block.stop
        ).items(),
        summary.weighted,
    ):
        child = copulas[link.child_table]
        link_sums, pooled_sums = np.split(pooled_sums, [len(child.scattered)])
        parent_counts = observed.pair_rows.diagonal()[effect.means]
        between_cov = weighted_moments.covariance[effect.means, effect.means]
        within_cov, uncertainty = _within_family_covariance(
            child, child_fanouts[link], between_cov, parent_counts, *link_sums.T
        )
        sibling_covs.append(
            SiblingCovariance(
                (child.observed.covariance - within_cov)
                * np.outer(child.gains, child.gains),
                uncertainty,
            )
        )
        _debias_mean_covariance(
            covariance,
            parent_block,
            effect.means,
            child_fanouts[link],
            child,
            within_cov,
        )
        _debias_stddev_covariance(
            covariance,
            parent_block,
            effect.deviations,
            child_fanouts[link],
            observed.mean[effect.deviations],
        )
    band_counts = [len(fanout.band_parents) for fanout in child_fanouts.values()]
    band_means = [
        BandMeans(rows[:count], mean[:count])
        for (rows, mean), count in zip(summary.by_band, band_counts)
    ]
    return Copula(
        names,
        gains,
        _get_numeric_indices(variables),
        observed,
        covariance,
        band_means,
        sibling_covs,
    )


def _keys(extended_df: DataFrame) -> list[str]:
    return [column for column in extended_df.columns if column.startswith("key_")]


def _dispersion_aggregates(score_col: str, suffix: str) -> dict[str, str]:
    """Build SQL aggregates for the dispersion of scores within a family, computed from exact sums.

    Returns a nearly unbiased estimate of the standard deviation (null for fewer than two scores), followed by the
    sum of squares and its degrees of freedom, which are pooled across all families.
    """
    count = f"count({score_col})"
    sum_squares = f"greatest(0D, sum(bigint({score_col}) * {score_col}) - pow(sum({score_col}), 2) / {count})"
    return {
        f"sd_{suffix}": f"IF({count} > 1, int(rint(sqrt({sum_squares} / ({count} - {DEVIATION_OFFSET}D)))), NULL)",
        f"{copula.SUMMAND_PREFIX}squares_{suffix}": f"IF({count} > 1, bigint(rint({sum_squares})), 0)",
        f"{copula.SUMMAND_PREFIX}degrees_{suffix}": f"greatest(0, {count} - 1)",
    }


def _build_extended_table(
    table: str,
    df: DataFrame,
    keys_df: DataFrame,
    variables: Mapping[str, Sequence[Variable]],
    fanouts: Mapping[Link, Families],
    child_tables: Tables,
) -> DataFrame:
    """Return the table's parameters as integer scores in :class:`Copula` order, plus auxiliary and key columns."""
    parent_link_indices = [
        i for i, link in enumerate(fanouts) if link.child_table == table
    ]
    child_links = {
        i: link for i, link in enumerate(fanouts) if link.parent_table == table
    }
    effect_cols = []
    for i, link in child_links.items():
        child_df = child_tables[link.child_table]
        param_cols = [
            column
            for column in child_df.columns
            if not column.startswith(("key_", *copula.NO_SCORE))
        ]
        aggregates = {
            f"mean_{i}_{j}": f"int(rint(sum({c}) / nullif(count({c}), 0)))"
            for j, c in enumerate(param_cols)
        }
        for j in _get_numeric_indices(variables[link.child_table]):
            aggregates |= _dispersion_aggregates(param_cols[j], f"{i}_{j}")
        size_col = f"{copula.WEIGHT_PREFIX}{i}"
        band_col = f"{copula.BAND_PREFIX}{i}"
        df = join_child_aggregates(
            df, f"key_{i}", child_df, f"key_{i}", size_col, aggregates, keys_df
        )
        df = fanouts[link].with_score(
            df.selectExpr("*", f"{size_col} AS size_{i}"), f"size_{i}", band_col
        )
        effect_cols += [*aggregates, size_col, band_col]
    base_cols = [
        *(f"score_{i}" for i in range(len(variables[table]))),
        *(f"size_{i}" for i in child_links),
    ]
    df = df.selectExpr(
        *base_cols, *effect_cols, *(f"key_{i}" for i in parent_link_indices)
    )
    return materialize(df) if parent_link_indices else df


def _regression_slopes(
    covariance: np.ndarray, parent_block: slice, block: slice
) -> np.ndarray:
    """Return the coefficients from regressing the parameters in ``block`` on those in ``parent_block``."""
    return covariance[block, parent_block] @ np.linalg.pinv(
        covariance[parent_block, parent_block],
        rcond=COLLINEARITY_THRESHOLD,
        hermitian=True,
    )


def _debias_stddev_covariance(
    covariance: np.ndarray,
    parent_block: slice,
    block: slice,
    fanout: Families,
    means: np.ndarray,
) -> None:
    """Remove sampling error in place from ``block``, the covariance of the measured standard deviations.

    The standard deviation of n children has a relative error of about 1 / sqrt(2n - 2). The variance that is explained
    by neither this error nor the parent's own columns is treated as an independent residual.
    """
    slopes = _regression_slopes(covariance, parent_block, block)
    measured_var = covariance.diagonal()[block].copy()
    explained_cov = slopes @ covariance[parent_block]
    rel_error_var = fanout.mean_inverse_size(less=1) / 2
    residual_var = (
        measured_var
        - (measured_var + means**2) * rel_error_var / (1 + rel_error_var)
        - explained_cov[:, block].diagonal()
    )
    covariance[block], covariance[:, block] = explained_cov, explained_cov.T
    covariance[block, block] += np.diag(np.maximum(residual_var, 0))


def _non_null_ratios(child: Copula, fanout: Families) -> np.ndarray:
    return child.observed.pair_rows.diagonal() / max(1, fanout.child_rows)


def _within_family_covariance(
    child: Copula,
    fanout: Families,
    between_cov: np.ndarray,
    parent_counts: np.ndarray,
    sum_squares: np.ndarray,
    dof: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled within-family score covariance and the uncertainty for :class:`SiblingCovariance`.

    The children's sums of products decompose into within-family and between-family (``between_cov``) terms when each
    family mean is weighted by its child count (Henderson, 1953). Null values and orphan rows add noise to this
    decomposition, so its weight decreases as their number grows. Variances of numeric and temporal variables don't
    depend on it: they are computed directly from ``sum_squares``.
    """
    total_cov = child.observed.covariance
    row_counts = fanout.linked_rows * _non_null_ratios(child, fanout)
    prior_counts = PRIOR_SIBLINGS + np.sqrt(
        np.maximum(fanout.child_rows - row_counts, 0)
    )
    data_weight, uncertainty = np.sqrt(
        [row_counts, prior_counts]
        / (np.maximum(row_counts - parent_counts, 0) + prior_counts)
    )
    within_cov = (total_cov - between_cov) * np.outer(
        data_weight, data_weight
    ) + total_cov * np.outer(uncertainty, uncertainty)

    variances = within_cov.diagonal().clip(0, total_cov.diagonal())
    numeric_indices = child.scattered
    uncertainty[numeric_indices] = np.sqrt(PRIOR_SIBLINGS / (dof + PRIOR_SIBLINGS))
    measured_var = sum_squares / scores.SCORE_SCALE**2 / (dof + PRIOR_SIBLINGS)
    variances[numeric_indices] = (
        measured_var + (total_cov.diagonal() * uncertainty**2)[numeric_indices]
    )
    scale = np.sqrt(np.outer(variances, variances))
    return (
        copula.nearest_correlation(within_cov / np.maximum(scale, EPSILON)) * scale,
        uncertainty,
    )


def _debias_mean_covariance(
    covariance: np.ndarray,
    parent_block: slice,
    block: slice,
    fanout: Families,
    child: Copula,
    within_cov: np.ndarray,
) -> None:
    """Convert ``block`` in place from the covariance of family means to that of the underlying effects.

    The mean of n children also includes 1/n of the within-family covariance ``within_cov``. Without this correction,
    generated siblings would be too strongly correlated.
    """
    explained_cov = (
        _regression_slopes(covariance, parent_block, block)
        @ covariance[parent_block, block]
    )
    inverse_sizes = np.minimum(
        1.0,
        fanout.mean_inverse_size()
        / np.maximum(_non_null_ratios(child, fanout), EPSILON),
    )
    noise_scale = np.sqrt(inverse_sizes) * child.gains
    residual_cov = (
        covariance[block, block]
        - explained_cov
        - within_cov * np.outer(noise_scale, noise_scale)
    )
    covariance[block, block] = explained_cov + copula.nearest_covariance(residual_cov)

    # Cap each effect's variance, which can't exceed that of the corresponding child parameter.
    variance_ratio = covariance.diagonal()[block] / np.maximum(
        child.covariance.diagonal(), EPSILON
    )
    shrinkage = np.ones(len(covariance))
    shrinkage[block] = 1 / np.sqrt(np.maximum(1.0, variance_ratio))
    covariance *= np.outer(shrinkage, shrinkage)
