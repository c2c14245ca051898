"""Sample correlated values for generated rows using matrix operations on Arrow batches.

Each row's latent normal variables are sampled around its parent effects. After rows are ranked by family size, the
variables are shifted toward the means of real parents with similar family sizes. They are then mapped to values
through their empirical CDF instead of the normal CDF, which preserves the marginal distributions even if a single
parent shifts a third of the rows.

Latent variables are never persisted or shuffled. They are a pure function of a few integers, the row's
:class:`Lineage`, and are recomputed by each task that needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tabletwin.functions.draws import RandomDraws, draw_uniforms
from tabletwin.model import scores
from tabletwin.model.copula import BandMeans, covariance_factor, nearest_covariance
from tabletwin.model.dataset import DatasetModel
from tabletwin.model.dependencies import Network
from tabletwin.model.families import Families
from tabletwin.model.hierarchy import (
    PRIOR_SIBLINGS,
    Copula,
    EffectIndices,
    SiblingCovariance,
    get_effect_indices,
)
from tabletwin.schema import Link

# How closely a row follows the real parents in its band. Kept below 1 to avoid copying a band's only parent.
BAND_FIDELITY = 0.98
# Lower bounds on a family's dispersion relative to the baseline, and on a row's residual variance.
MIN_DISPERSION = 0.1
MIN_OWN_VARIANCE = 0.01
CALIBRATION_BINS = 4096
FIXED_POINT_SCALE = 1 << 20
# With this slope, the logistic function approximates the standard normal CDF.
LOGISTIC_SLOPE = 1.702


class Inherited(NamedTuple):
    """Parameters for applying one parent link's effect to a table.

    ``stand_in`` is the covariance factor used to sample an effect for rows without a parent. Within-family
    variation is scaled by ``usual`` plus ``gain`` times the effect's deviations.
    """

    stand_in: np.ndarray
    usual: np.ndarray
    gain: np.ndarray


class _EffectMoments(NamedTuple):
    """An effect's ``mean`` and ``covariance`` across parents, and the covariance of its means across children.

    ``measured`` flags the deviations that were observed in at least one real family.
    """

    mean: np.ndarray
    covariance: np.ndarray
    among_children: np.ndarray
    measured: np.ndarray


class SizeBands(NamedTuple):
    """Statistics of one link's real parents, grouped into family size bands.

    Attributes:
        size: Index of the variable used to rank families by size.
        slopes: Regression slope of each variable on the size variable.
        ends: Cumulative fraction of parents at the end of each band except the last.
        shifts: Offset of the real mean from the regression, per variable and band.
        kept: Fraction of a row's residual retained when the shift is applied, per variable and band.
        filled: Non-null rate among real parents, per variable and band.
    """

    size: int
    slopes: np.ndarray
    ends: np.ndarray
    shifts: np.ndarray
    kept: np.ndarray
    filled: np.ndarray

    def band_of(self, ranks: pa.Array, row_count: int) -> np.ndarray:
        return np.searchsorted(self.ends, (ranks.to_numpy() + 1) / row_count)

    def settled(
        self, latents: np.ndarray, ranks: pa.Array, row_count: int
    ) -> np.ndarray:
        band = self.band_of(ranks, row_count)
        explained = np.outer(self.slopes, latents[self.size])
        return (
            explained
            + self.shifts[:, band]
            + self.kept[:, band] * (latents - explained)
        )


class Calibration(NamedTuple):
    """Empirical distributions of the generated latent variables, ``overall`` and ``within`` each network context."""

    overall: np.ndarray
    within: dict[int, np.ndarray]


class LatentSampler(NamedTuple):
    """Sampler for a table's latent normal variables, in copula parameter order.

    Attributes:
        network: Distributions of the table's variables.
        always_drawn: Indices of the variables that are never null.
        noise: Factor of the residual covariance not explained by parent effects.
        scattered: Indices of the variables whose dispersion depends on the parents.
        deviations: Standard deviation of each variable.
        inherited: Effect parameters for each parent link.
        bands: Real parent statistics by family size for each child link.
        effects: Effect indices for each child link.
    """

    network: Network
    always_drawn: list[int]
    noise: np.ndarray
    scattered: list[int]
    deviations: np.ndarray
    inherited: dict[Link, Inherited]
    bands: dict[Link, SizeBands]
    effects: dict[Link, EffectIndices]

    @property
    def stands_alone(self) -> bool:
        """Whether the table's variables, if any, are independent of parents and contexts and affect no child table."""
        return not (
            len(self.noise)
            and (self.inherited or self.bands or self.network.conditionals)
        )

    @property
    def is_dealt_ranks(self) -> bool:
        """Whether ranks can be assigned without sorting: the table has one child link and no parent effects."""
        return len(self.bands) == 1 and not self.inherited

    def draw(
        self, seeds: np.ndarray, effects: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Sample latent variables from row ``seeds``. ``effects`` has a (has-parent mask, effect) pair per link."""
        latents = _sample_correlated_normals(self.noise, seeds, stream=1)
        width = len(self.noise)
        for stream, (link, (has_parent, parent_effect)) in reversed(
            list(enumerate(zip(self.inherited.values(), effects), 2))
        ):
            effect = np.empty((len(link.stand_in), len(seeds)))
            effect[:, has_parent] = parent_effect
            effect[:, ~has_parent] = _sample_correlated_normals(
                link.stand_in, seeds[~has_parent], stream
            )
            latents[self.scattered] *= np.maximum(
                link.usual + link.gain * effect[width:].T, MIN_DISPERSION
            ).T
            latents += effect[:width]
        return latents

    def settle(
        self, latents: np.ndarray, ranks: Sequence[pa.Array], row_count: int
    ) -> np.ndarray:
        """Adjust ``latents`` for the rows' family size ``ranks``, given as one array per child link."""
        for bands, rank in zip(self.bands.values(), ranks):
            if self.is_dealt_ranks:
                size_scores = scores.normal_quantile(
                    (rank.to_numpy() + 0.5) / row_count
                )
                latents = latents + np.outer(
                    bands.slopes, size_scores - latents[bands.size]
                )
            latents = bands.settled(latents, rank, row_count)
        return latents

    def size_share(self, link: Link, size_expr: str) -> str:
        """Return SQL that maps ``size_expr``, the latent family size on ``link``, monotonically into (0, 1)."""
        return f"1 / (1 + exp({size_expr} * {-LOGISTIC_SLOPE / self.deviations[self.bands[link].size]}D))"

    def sample(self, seed: Column) -> Column:
        """Sample like :meth:`Lineage.quantiles`, for an independent table whose variables are exactly normal."""

        def sample_batch(seed_array: pa.Array) -> pa.Array:
            seeds = seed_array.to_numpy().view(np.uint64)
            latents = (
                _sample_correlated_normals(self.noise, seeds, stream=1)
                / self.deviations[:, None]
            )
            return _to_list_array(
                self._drawn_at(scores.normal_cdf(latents), seeds, None, {})[0]
            )

        return F.arrow_udf(sample_batch, ArrayType(DoubleType()))(seed)

    def valued(
        self,
        latents: np.ndarray,
        columns: Sequence[pa.Array],
        row_count: int,
        calibration: Calibration,
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Map adjusted ``latents`` to values with :meth:`Network.draw`. ``columns`` starts with the seeds and ranks."""
        grid = np.arange(CALIBRATION_BINS + 1)
        positions = self.grid_places(latents)
        non_null_rates = None
        probabilities = np.array(
            [np.interp(x, grid, cdf) for x, cdf in zip(positions, calibration.overall)]
        )
        if self.bands:
            first_link_bands = next(iter(self.bands.values()))
            non_null_rates = first_link_bands.filled[
                : len(probabilities), first_link_bands.band_of(columns[1], row_count)
            ]
        return self._drawn_at(
            probabilities,
            columns[0].to_numpy().view(np.uint64),
            non_null_rates,
            calibration.within,
        )

    def _drawn_at(
        self,
        probabilities: np.ndarray,
        seeds: np.ndarray,
        non_null_rates: np.ndarray | None,
        rankings: Mapping[int, np.ndarray],
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Sample values at ``probabilities``. Per-row ``non_null_rates``, if given, override the column-level rates."""
        non_null_rates = np.array(
            [[1 - marginal.null_rate] for marginal in self.network.marginals]
            if non_null_rates is None
            else non_null_rates
        )
        non_null_rates[self.always_drawn] = 1
        return self.network.draw(
            probabilities,
            draw_uniforms(seeds, np.arange(len(probabilities))[:, None]),
            non_null_rates,
            rankings,
        )

    def grid_places(self, latents: np.ndarray) -> np.ndarray:
        marginal_slice = slice(len(self.network.marginals))
        return (
            0.5
            + np.arctan(
                latents[marginal_slice] / self.deviations[marginal_slice, None] / 2
            )
            / np.pi
        ) * CALIBRATION_BINS


class Lineage(NamedTuple):
    """Inputs that determine a table's latent variables: the row numbers and ranks of its rows and their ancestors.

    Attributes:
        sampler: The table's sampler.
        draws: The table's random draws, whose ``row`` is the row number column.
        count: Number of generated rows.
        ranks: Family size rank column for each child link.
        parents: For each parent link, the parent's lineage and its column prefix in this table.
    """

    sampler: LatentSampler
    draws: RandomDraws
    count: int
    ranks: list[str]
    parents: dict[Link, tuple[Lineage, str]]

    @property
    def columns(self) -> list[str]:
        ancestor_columns = (
            prefix + column
            for parent, prefix in self.parents.values()
            for column in parent.columns
        )
        return [self.draws.row, *self.ranks, *ancestor_columns]

    def size(self, link: Link) -> Column:
        """Return the latent family size on the child ``link``, used as the sort key for rows not yet ranked."""
        unranked = self._replace(ranks=[])
        size_index = self.sampler.bands[link].size

        def sample_latent_size(*columns: pa.Array) -> pa.Array:
            return pa.array(unranked._values(columns)[size_index])

        return F.arrow_udf(sample_latent_size, DoubleType())(*unranked._inputs())

    def quantiles(self, df: DataFrame) -> Column:
        """Return each marginal's quantile at its latent variable's percentile rank in ``df``, or NaN for null."""
        calibration = self._calibration(df.select(*self._inputs()))

        def compute_quantiles(*columns: pa.Array) -> pa.Array:
            return _to_list_array(self._valued(columns, calibration)[0])

        return F.arrow_udf(compute_quantiles, ArrayType(DoubleType()))(*self._inputs())

    def _calibration(self, inputs_df: DataFrame) -> Calibration:
        """Compute the empirical distributions in one pass over the rows, plus one pass per network level."""
        network = self.sampler.network
        inputs_df = inputs_df.toDF(*self.columns)
        variables = range(len(network.marginals))

        def compute_histograms(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
            bins = (
                self.sampler.grid_places(self._values(batch.columns))
                .astype(np.int64)
                .clip(max=CALIBRATION_BINS - 1)
            )
            return {
                i: np.bincount(bins[i], minlength=CALIBRATION_BINS) for i in variables
            }

        histograms = _sum_histograms(
            inputs_df,
            compute_histograms,
            dict.fromkeys(variables, np.zeros(CALIBRATION_BINS)),
        )
        cdfs = np.pad(
            np.cumsum(list(histograms.values()), axis=1), [(0, 0), (1, 0)]
        ) / max(1, self.count)
        calibration = Calibration(cdfs, {})
        while templates := network.next_to_rank(calibration.within):
            calibration.within.update(
                _sum_histograms(
                    inputs_df,
                    lambda batch: self._valued(batch.columns, calibration)[1],
                    templates,
                )
            )
        return calibration

    def _inputs(self, prefix: str = "") -> list[Column]:
        """Return :attr:`columns` with each row number replaced by a seed. A missing parent's columns are all null."""
        row_column = prefix + self.draws.row
        seed = F.expr(
            f"nvl2({row_column}, {self.draws.per(row_column).bits('latent')}, NULL)"
        )
        ancestor_inputs = (
            column
            for parent, parent_prefix in self.parents.values()
            for column in parent._inputs(prefix + parent_prefix)
        )
        return [seed, *(F.col(prefix + rank) for rank in self.ranks), *ancestor_inputs]

    def _valued(
        self, inputs: Sequence[pa.Array], calibration: Calibration
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        return self.sampler.valued(
            self._values(inputs), inputs, self.count, calibration
        )

    def _values(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        input_iter = iter(inputs)
        seeds, *ranks = islice(input_iter, 1 + len(self.ranks))
        effects = [
            parent._effect(link, list(islice(input_iter, len(parent.columns))))
            for link, (parent, _) in self.parents.items()
        ]
        return self.sampler.settle(
            self.sampler.draw(seeds.to_numpy().view(np.uint64), effects),
            ranks,
            self.count,
        )

    def _effect(
        self, link: Link, inputs: Sequence[pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the children with a parent in this table, and their effects, computed once per parent."""
        has_parent = inputs[0].is_valid().to_numpy(zero_copy_only=False)
        _, first_indices, parent_indices = np.unique(
            inputs[0].drop_null().to_numpy(), return_index=True, return_inverse=True
        )
        first_child_indices = np.flatnonzero(has_parent)[first_indices]
        latents = self._values([column.take(first_child_indices) for column in inputs])
        return has_parent, latents[self.sampler.effects[link].whole, parent_indices]


def _sum_histograms(
    df: DataFrame,
    histogram_fn: Callable[[pa.RecordBatch], dict[int, np.ndarray]],
    templates: dict[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Apply ``histogram_fn`` to each batch of ``df`` and sum the results into arrays shaped like ``templates``."""
    sizes = [histogram.size for histogram in templates.values()]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(sum(sizes), np.int64)
        for batch in batches:
            totals += np.concatenate(
                [histogram.ravel() for histogram in histogram_fn(batch).values()]
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "rows": totals[totals > 0]}
        )

    cell_counts = (
        df.mapInArrow(aggregate_partition, "cell bigint, rows bigint")
        .groupBy("cell")
        .agg(F.sum("rows"))
        .toArrow()
    )
    parts = np.split(
        np.bincount(*(column.to_numpy() for column in cell_counts.columns), sum(sizes)),
        np.cumsum(sizes),
    )
    return {
        key: part.reshape(histogram.shape)
        for (key, histogram), part in zip(templates.items(), parts)
    }


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix)), matrix.T.ravel()
    )


def _sample_correlated_normals(
    factor: np.ndarray, seeds: np.ndarray, stream: int
) -> np.ndarray:
    """Sample one column of correlated normals per seed.

    Both matrices are rounded to fixed point so that their product is exact. The result for a row therefore does
    not depend on batching or floating-point summation order.
    """
    nonzero_columns = np.flatnonzero(np.rint(factor * FIXED_POINT_SCALE).any(axis=0))
    normals = np.empty((len(nonzero_columns), len(seeds)))
    for row, i in zip(normals, nonzero_columns):
        row[:] = scores.normal_quantile(draw_uniforms(seeds, stream << 32 | int(i)))
    return (
        np.rint(factor[:, nonzero_columns] * FIXED_POINT_SCALE)
        @ np.rint(normals * FIXED_POINT_SCALE)
        / FIXED_POINT_SCALE**2
    )


def _size_band_means(fanout: Families) -> np.ndarray:
    """Return the per-band mean of the standard normal variable used to rank families."""
    return (
        scores.partial_means(fanout.band_parents)
        * fanout.parent_keys
        / fanout.band_parents
    )


def _fit_size_bands(
    copula: Copula,
    covariance: np.ndarray,
    size_index: int,
    fanout: Families,
    observed: BandMeans,
) -> SizeBands:
    """Fit size bands. The mean of n parents carries 1/n of their variance, so each row's is reduced accordingly."""
    slopes = covariance[:, size_index] / covariance[size_index, size_index]
    parent_counts = fanout.band_parents
    if not len(parent_counts):
        zeros = np.zeros((len(slopes), 1))
        return SizeBands(size_index, slopes, np.empty(0), zeros, zeros + 1, zeros + 1)
    weights = observed.rows / np.maximum(observed.rows.sum(axis=0), 1)
    centred_means = (
        observed.mean - (weights * observed.mean).sum(axis=0)
    ) * copula.gains
    shifts = (
        BAND_FIDELITY
        * (centred_means - np.outer(_size_band_means(fanout), slopes))
        * (observed.rows > 0)
    )
    residual_scales = np.sqrt(
        1 - BAND_FIDELITY**2 * (observed.rows > 0) / np.maximum(observed.rows, 1)
    )
    non_null_rates = observed.rows / np.maximum(observed.rows[:, [size_index]], 1)
    return SizeBands(
        size_index,
        slopes,
        np.cumsum(parent_counts)[:-1] / parent_counts.sum(),
        shifts.T,
        residual_scales.T,
        non_null_rates.T,
    )


def _compute_effect_moments(
    copula: Copula,
    covariance: np.ndarray,
    effect: EffectIndices,
    bands: SizeBands,
    fanout: Families,
) -> _EffectMoments:
    """Compute an effect's moments. The covariance across children weights each band by its child row count."""
    slopes = bands.slopes[effect.means]
    child_covariance = covariance[effect.means, effect.means]
    if fanout.linked_rows:
        weights = np.bincount(fanout.bands, fanout.children) / fanout.linked_rows
        residual_scales = bands.kept[effect.means]
        band_means = bands.shifts[effect.means] + np.outer(
            slopes, _size_band_means(fanout)
        )
        band_means -= (band_means @ weights)[:, None]
        residual = (
            child_covariance
            - np.outer(slopes, slopes) * covariance[bands.size, bands.size]
        )
        child_covariance = (
            band_means * weights @ band_means.T
            + residual_scales * weights @ residual_scales.T * residual
        )
    is_observed = copula.observed.pair_rows.diagonal()[effect.deviations] > 0
    return _EffectMoments(
        copula.observed.mean[effect.whole],
        covariance[effect.whole, effect.whole],
        child_covariance,
        is_observed,
    )


def _build_inherited_effect(
    effect: _EffectMoments,
    width: int,
    fanout: Families,
    unscaled_std: np.ndarray | None,
) -> Inherited:
    """Build an effect that rescales within-family variation from ``unscaled_std`` to the real standard deviations.

    If ``unscaled_std`` is None, the variation is scaled around its existing level. Deviations are only observable
    for children with siblings, so the scaling shrinks toward 1 when there are few of them.
    """
    mean = effect.mean[width:]
    variance = effect.covariance.diagonal()[width:]
    base_std = np.sqrt(mean**2 + variance) if unscaled_std is None else unscaled_std
    weight = (
        effect.measured
        * fanout.later_siblings
        / (fanout.later_siblings + PRIOR_SIBLINGS)
    )
    gain = weight / np.where(base_std > 0, base_std, np.inf)
    return Inherited(
        covariance_factor(effect.covariance), 1 + gain * (mean - base_std), gain
    )


def build_latent_samplers(model: DatasetModel) -> dict[str, LatentSampler]:
    """Build each table's sampler in topological order, using the covariance unexplained by parent effects as noise.

    For the first link, the observed sibling covariance is subtracted instead of the covariance the effect would
    explain. The difference is small, but can be as large as the entire remaining within-family covariance.
    """
    fanouts = model.families if model.method == "hierarchical" else {}
    copulas = {table: table_model.copula for table, table_model in model.tables.items()}
    samplers: dict[str, LatentSampler] = {}
    effect_moments: dict[Link, _EffectMoments] = {}
    sibling_covariances: dict[Link, SiblingCovariance] = {}
    for table in (table for level in model.schema.levels() for table in level):
        copula, variables = copulas[table], model.tables[table].variables
        width, own_width = len(copula.parameters), len(variables) + len(copula.by_size)
        parent_links = [link for link in fanouts if link.child_table == table]
        explained = [effect_moments[link].among_children for link in parent_links]
        sibling_explained = [
            shared + explained[0] * np.outer(shrinkage, shrinkage)
            for shared, shrinkage in map(sibling_covariances.get, parent_links[:1])
        ]
        residual = nearest_covariance(
            copula.covariance - sum([*sibling_explained, *explained[1:]])
        )
        residual[range(own_width), range(own_width)] = np.maximum(
            residual.diagonal()[:own_width], MIN_OWN_VARIANCE
        )
        within_family_std = (
            np.sqrt((residual + sum(explained[1:])).diagonal())
            * copula.observed.deviation
        )
        inherited = {
            link: _build_inherited_effect(
                effect_moments[link],
                width,
                fanouts[link],
                None if i else within_family_std[copula.scattered],
            )
            for i, link in enumerate(parent_links)
        }
        covariance = residual + sum(explained)
        effects = get_effect_indices(table, list(fanouts), copulas, own_width)
        bands = {}
        for size_index, (link, band_means) in enumerate(
            zip(effects, copula.by_size), start=len(variables)
        ):
            bands[link] = _fit_size_bands(
                copula, covariance, size_index, fanouts[link], band_means
            )
            effect_moments[link] = _compute_effect_moments(
                copula, covariance, effects[link], bands[link], fanouts[link]
            )
        sibling_covariances |= zip(effects, copula.kinships)
        noise_factor = covariance_factor(residual)
        std_devs = np.sqrt(covariance.diagonal()[:own_width])
        non_null_indices = [
            i for i, variable in enumerate(variables) if variable.always_drawn
        ]
        samplers[table] = LatentSampler(
            model.tables[table].network,
            non_null_indices,
            noise_factor,
            copula.scattered,
            std_devs,
            inherited,
            bands,
            effects,
        )
    return samplers
