"""Histogram-based gradient-boosted decision trees, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 128

# Shrinks the values of leaves with few samples towards 0.
_L2_REGULARIZATION = 0.1

# Subsample features per tree so the ensemble does not overfit to the few that happen to separate the training data.
_FEATURE_FRACTION = 0.25
_MIN_FEATURES = 4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, one per array row. The children of node `n` are `2n + 1` and `2n + 2`.

    A sample goes right if its `feature` value exceeds `threshold`, which is infinite for nodes that do not split.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Traversal is vectorized over rows and trees, level by level."""
        trees, num_internal_nodes = self.feature.shape
        tree = np.arange(trees)
        node = np.zeros((len(features), trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return sigmoid(
            self.base + self.leaf[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> GradientBoostedTrees:
    """Fit an ensemble by minimising logistic loss, one Newton step per tree. With no training rows, it predicts 0.5."""
    edges = np.array([_compute_bin_edges(column) for column in features.T])
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T)]
    )
    base_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), base_logit)
    rng = np.random.default_rng(0)
    features_per_tree = max(round(len(edges) * _FEATURE_FRACTION), _MIN_FEATURES)
    fitted_trees = []
    for _ in range(trees):
        probabilities = sigmoid(logits)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        sampled_features = rng.permutation(len(edges))[:features_per_tree]
        subset_indices, split_bins, leaf_indices = _grow_tree(
            binned[:, sampled_features], gradient, hessian, depth
        )
        split_features = sampled_features[subset_indices]
        grad_sum, hess_sum = (
            np.bincount(leaf_indices, values, 2**depth)
            for values in (gradient, hessian)
        )
        leaf_values = -learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        logits += leaf_values[leaf_indices]
        fitted_trees.append(
            (split_features, edges[split_features, split_bins], leaf_values)
        )
    return GradientBoostedTrees(base_logit, *map(np.array, zip(*fitted_trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute `BINS` upper bin edges, using midpoints between adjacent values at quantiles and in the widest gaps."""
    edges = np.full(BINS, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values, np.linspace(0, 1, BINS * 3 // 4), method="lower"
        )
        widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: BINS // 4]
        lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)[
            :-1
        ]
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Return each internal node's split feature and split bin (the last bin sent left), and each row's leaf index.
    """
    num_rows, num_features = binned.shape
    bin_offsets = binned + np.arange(num_features) * BINS
    weights = np.repeat(gradient, num_features), np.repeat(hessian, num_features)
    node = np.zeros(num_rows, np.intp)
    split_features, split_bins = [], []
    for level in range(depth):
        num_nodes = 2**level
        histogram_indices = (node[:, None] * num_features * BINS + bin_offsets).ravel()
        grad_sum, hess_sum = (
            np.bincount(histogram_indices, w, num_nodes * num_features * BINS)
            .reshape(-1, BINS)
            .cumsum(axis=1)
            for w in weights
        )
        gain = grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + (
            grad_sum[:, -1:] - grad_sum
        ) ** 2 / (hess_sum[:, -1:] - hess_sum + _L2_REGULARIZATION)
        # The last bin sends all rows left, so it is selected when no split improves the gain.
        best_feature, best_bin = np.divmod(
            gain.reshape(num_nodes, -1).argmax(axis=1), BINS
        )
        node = 2 * node + (
            binned[np.arange(num_rows), best_feature[node]] > best_bin[node]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node
