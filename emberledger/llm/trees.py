"""Histogram gradient-boosted trees for binary classification, stored as flat arrays for vectorized NumPy inference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training an ensemble."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold, so nodes without a split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of ``samples``, traversing all trees one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by minimizing logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = params.trees, 2**params.depth - 1
    ensemble = TreeEnsemble(
        prior,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((shape[0], shape[1] + 1)),
    )
    if not len(labels):
        return ensemble
    binned = np.array([_assign_bins(column, params.bins) for column in samples.T])
    margins = np.full(len(labels), prior)
    for features, thresholds, leaves in zip(
        ensemble.features, ensemble.thresholds, ensemble.leaves
    ):
        predicted = _sigmoid(margins)
        gradient = labels - predicted
        hessian = predicted * (1 - predicted)
        indices_by_node = [np.arange(len(labels))]
        for node in range(len(features)):
            indices = indices_by_node[node]
            if split := _find_best_split(
                binned[:, indices], gradient[indices], hessian[indices], params
            ):
                features[node], last_bin = split
                values = samples[indices, features[node]]
                left_mask = binned[features[node], indices] <= last_bin
                thresholds[node] = (
                    values[left_mask].max() + values[~left_mask].min()
                ) / 2
            right_mask = samples[indices, features[node]] > thresholds[node]
            indices_by_node += [indices[~right_mask], indices[right_mask]]
        for leaf, indices in enumerate(indices_by_node[len(features) :]):
            leaves[leaf] = (
                params.learning_rate
                * gradient[indices].sum()
                / (hessian[indices].sum() + params.l2_penalty)
            )
            margins[indices] += leaves[leaf]
    return ensemble


def _assign_bins(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the bin index of each value.

    Half of the bin edges are quantiles. The rest are evenly spaced, so that some fall in the gaps between clusters.
    """
    steps = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.searchsorted(
        np.union1d(np.quantile(values, steps), values.min() + steps * np.ptp(values)),
        values,
    )


def _find_best_split(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[int, int] | None:
    """Return the feature and last left bin of the highest-gain split, or None if no gain exceeds ``min_gain``.

    Ties are resolved in favour of the first split.
    """
    left_grad, left_hess, left_count = (
        np.array([np.bincount(bins, weights, params.bins) for bins in binned]).cumsum(
            axis=1
        )
        for weights in (gradient, hessian, None)
    )

    def score(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + params.l2_penalty)

    sum_grad, sum_hess = gradient.sum(), hessian.sum()
    gain = (
        score(left_grad, left_hess)
        + score(sum_grad - left_grad, sum_hess - left_hess)
        - score(sum_grad, sum_hess)
    )
    gain[np.minimum(left_count, len(gradient) - left_count) < params.min_leaf_rows] = (
        -np.inf
    )
    return (
        divmod(int(gain.argmax()), params.bins)
        if gain.max() > params.min_gain
        else None
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
