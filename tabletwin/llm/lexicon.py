"""Learned weights for hashed tokens, used to reduce a bag of names or words to one numeric decision tree feature."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MIN_EXAMPLES = 8
L2_PENALTY = 1.0
TRAINING_STEPS = 150


class TokenBags(NamedTuple):
    """Bags of tokens as parallel arrays of bag indices (``owners``) and 64-bit token ``hashes``."""

    owners: np.ndarray
    hashes: np.ndarray


class Lexicon(NamedTuple):
    """Sorted token ``hashes`` and their ``weights``. Out-of-vocabulary tokens have zero weight."""

    hashes: np.ndarray
    weights: np.ndarray

    def sums(self, bags: TokenBags, num_bags: int) -> np.ndarray:
        """Return the sum of token weights for each of the ``num_bags`` bags."""
        prefix_filter = np.zeros(1 << 16, bool)
        prefix_filter[self.hashes >> 48] = True
        bag_ids, hashes = (array[prefix_filter[bags.hashes >> 48]] for array in bags)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.bincount(
            bag_ids, self.weights[indices] * (self.hashes[indices] == hashes), num_bags
        )


def fit_lexicon(
    bags: TokenBags, labels: np.ndarray, min_weight: float = -np.inf
) -> Lexicon:
    """Fit a ridge logistic regression of ``labels`` on the tokens that occur in at least ``MIN_EXAMPLES`` bags."""
    hashes, token_ids, counts = np.unique(
        bags.hashes, return_inverse=True, return_counts=True
    )
    is_frequent = counts >= MIN_EXAMPLES
    bag_ids = bags.owners[is_frequent[token_ids]]
    token_ids = (np.cumsum(is_frequent) - 1)[token_ids[is_frequent[token_ids]]]
    weights, velocity = np.zeros((2, is_frequent.sum() + 1))
    # Upper bound on the loss curvature for each weight and for the bias, which is the last element.
    bag_sizes = np.bincount(bag_ids, minlength=len(labels)) + 1
    curvatures = (
        np.append(
            np.bincount(token_ids, bag_sizes[bag_ids], len(weights) - 1),
            bag_sizes.sum(),
        )
        / 4
        + L2_PENALTY
    )
    for step in range(TRAINING_STEPS):
        lookahead = weights + velocity * step / (step + 3)
        errors = (
            0.5
            + 0.5
            * np.tanh(
                (
                    np.bincount(bag_ids, lookahead[token_ids], len(labels))
                    + lookahead[-1]
                )
                / 2
            )
            - labels
        )
        gradient = np.append(
            np.bincount(token_ids, errors[bag_ids], len(weights) - 1)
            + L2_PENALTY * lookahead[:-1],
            errors.sum(),
        )
        new_weights = lookahead - gradient / curvatures
        new_weights[:-1] = np.maximum(new_weights[:-1], min_weight)
        weights, velocity = new_weights, new_weights - weights
    nonzero_indices = np.flatnonzero(weights[:-1])
    return Lexicon(hashes[is_frequent][nonzero_indices], weights[nonzero_indices])
