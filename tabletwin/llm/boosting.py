"""Histogram-based gradient-boosted decision trees for binary classification, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 48
LEARNING_RATE = 0.3
L2_REGULARIZATION = 8.0
ROWS_PER_TREE = 4000
BINNING_SAMPLE_SIZE = 30_000
FEATURE_FRACTION = 0.6


def _find_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the leaf index of each sample (column of ``features``) in a complete tree stored in level order."""
    num_samples = features.shape[1]
    values = features.ravel()
    offsets = split_features * num_samples
    samples = np.arange(num_samples)
    nodes = np.zeros(num_samples, np.int64)
    for _ in range(len(split_features).bit_length()):
        nodes = 2 * nodes + 1 + (values[offsets[nodes] + samples] > thresholds[nodes])
    return nodes - len(split_features)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as arrays with one row per tree.

    Attributes:
        tested: Split feature of each internal node.
        limits: Split threshold of each internal node, the inclusive upper bound of its left branch.
        values: Output value of each leaf.
    """

    tested: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds for ``features`` of shape ``(num_features, num_samples)``."""
        trees = zip(self.tested, self.limits, self.values)
        return sum(
            values[_find_leaf_indices(features, split_features, thresholds)]
            for split_features, thresholds, values in trees
        )


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split of each internal node as its feature index and the last bin of its left branch."""
    (num_features, num_samples), splits = binned.shape, []
    flat_bins = binned + NUM_BINS * np.arange(num_features)[:, None]
    nodes = np.zeros(num_samples, np.int64)
    weights = [np.tile(values, num_features) for values in (gradients, hessians)]
    for level in range(depth):
        hist_indices, shape = (flat_bins + nodes * num_features * NUM_BINS).ravel(), (
            1 << level,
            num_features,
            NUM_BINS,
        )
        g, h = (
            np.bincount(hist_indices, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in weights
        )
        gain = g**2 / (h + L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + L2_REGULARIZATION
        )
        splits.append(gain.reshape(1 << level, -1).argmax(axis=1))
        split_features, split_bins = np.divmod(splits[-1][nodes], NUM_BINS)
        nodes = 2 * nodes + (
            binned[split_features, np.arange(num_samples)] > split_bins
        )
    return np.divmod(np.concatenate(splits), NUM_BINS)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, half from all values and half from distinct ones so sparse features get bins too."""
    probabilities = np.linspace(0, 1, NUM_BINS // 2)
    return np.sort(
        np.concatenate(
            [
                np.quantile(data, probabilities, method="lower")
                for data in (values, np.unique(values))
            ]
        )
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 90,
    depth: int = 5,
    seed: int = 42,
) -> BoostedTrees:
    """Minimize logistic loss with Newton boosting, growing each tree on rows sampled by gradient magnitude."""
    rng, (num_features, num_samples) = np.random.default_rng(seed), features.shape
    bin_edges = np.array(
        list(
            map(
                _compute_bin_edges,
                features[:, :: 1 + num_samples // BINNING_SAMPLE_SIZE],
            )
        )
    )
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features)],
        np.uint8,
    )
    log_odds, trees = np.zeros(num_samples), []
    for _ in range(num_trees):
        probabilities = 0.5 + 0.5 * np.tanh(log_odds / 2)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampling_probs = np.minimum(
            1, ROWS_PER_TREE * np.abs(gradients) / np.abs(gradients).sum()
        )
        sampled_rows = np.flatnonzero(rng.random(num_samples) < sampling_probs)
        sampled_features = rng.permutation(num_features)[
            : max(1, round(FEATURE_FRACTION * num_features))
        ]
        weighted_derivatives = (
            values[sampled_rows] / sampling_probs[sampled_rows]
            for values in (gradients, hessians)
        )
        best_features, split_bins = _grow_tree(
            binned[np.ix_(sampled_features, sampled_rows)], *weighted_derivatives, depth
        )
        split_features = sampled_features[best_features]
        thresholds = bin_edges[sampled_features[best_features], split_bins]
        leaf_indices = _find_leaf_indices(features, split_features, thresholds)
        g, h = (
            np.bincount(leaf_indices, values, 1 << depth)
            for values in (gradients, hessians)
        )
        leaf_values = -LEARNING_RATE * g / (h + L2_REGULARIZATION)
        log_odds += leaf_values[leaf_indices]
        trees.append((split_features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))
