"""Normal score transforms, which map a column's values to standard normal quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np

# Scores are fixed-point integers at this scale, so sums are exact regardless of Spark's aggregation order.
SCORE_SCALE = 1 << 10

# Normal CDF coefficients from Abramowitz and Stegun, 26.2.19; the error is below 2e-7.
_CDF_POLYNOMIAL = (
    1.0,
    0.0498673470,
    0.0211410061,
    0.0032776263,
    0.0000380036,
    0.0000488906,
    0.0000053830,
)
# Inverse CDF numerator and denominator coefficients from 26.2.23; the error is below half a score unit.
_QUANTILE_COEFFICIENTS = (
    (2.515517, 0.802853, 0.010328),
    (1.0, 1.432788, 0.189269, 0.001308),
)
_NORMAL = NormalDist()


def normal_cdf(z: np.ndarray) -> np.ndarray:
    base = np.polynomial.polynomial.polyval(np.abs(z), _CDF_POLYNOMIAL)
    for _ in range(4):
        base *= base
    return np.where(z < 0, 0.5 / base, 1 - 0.5 / base)


def normal_quantile(probabilities: np.ndarray) -> np.ndarray:
    tail = np.sqrt(-2 * np.log(np.minimum(probabilities, 1 - probabilities)))
    numerator, denominator = (
        np.polynomial.polynomial.polyval(tail, coeffs)
        for coeffs in _QUANTILE_COEFFICIENTS
    )
    return np.sign(probabilities - 0.5) * (tail - numerator / denominator)


def midpoint_scores(counts: Sequence[int]) -> np.ndarray:
    """Return the normal quantile at the midpoint of each ordered cell, given the cells' row ``counts``."""
    weights = np.asarray(counts, float)
    return np.array(
        [
            _NORMAL.inv_cdf(p)
            for p in (np.cumsum(weights) - weights / 2) / max(1, weights.sum())
        ]
    )


def integer_scores(counts: Sequence[int]) -> np.ndarray:
    return np.rint(midpoint_scores(counts) * SCORE_SCALE).astype(int)


def normal_score_sql(probability: str) -> str:
    """Return SQL for the integer normal score of the ``probability`` column, which must be strictly between 0 and 1."""
    tail = f"sqrt(-2 * ln(least({probability}, 1 - {probability})))"
    numerator, denominator = (
        " + ".join(f"{c}D * pow({tail}, {n})" for n, c in enumerate(coeffs))
        for coeffs in _QUANTILE_COEFFICIENTS
    )
    return f"CAST(rint(sign({probability} - 0.5D) * ({tail} - ({numerator}) / ({denominator})) * {SCORE_SCALE}) AS INT)"


def partial_means(counts: Sequence[int]) -> np.ndarray:
    """Return each ordered cell's contribution to the mean of a standard normal variable binned into these cells."""
    weights = np.asarray(counts, float)
    edge_densities = [
        _NORMAL.pdf(_NORMAL.inv_cdf(p))
        for p in np.cumsum(weights)[:-1] / max(1, weights.sum())
    ]
    return -np.diff([0.0, *edge_densities, 0.0])[: len(weights)]


def signal(counts: Sequence[int]) -> float:
    """Return the covariance of a column's scores with its latent normal variable: 1 if continuous, 0 if constant.

    Ties attenuate every covariance involving the column by approximately this factor.
    """
    return float(midpoint_scores(counts) @ partial_means(counts))
