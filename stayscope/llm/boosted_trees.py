"""Histogram-based gradient boosting for binary classification, with trees flattened into arrays.

Every tree is complete: node ``i`` has children ``2i + 1`` and ``2i + 2``, and a node with no
qualifying split sends all rows left. Prediction is therefore vectorized across all rows and trees,
with one step per level.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Attributes:
        trees: The number of boosting rounds.
        depth: The number of split levels in each tree.
        learning_rate: The shrinkage factor applied to each Newton step.
        bins: The number of quantile bins per feature. Bin edges are the candidate splits.
        l2: The L2 regularization strength on leaf values.
        min_gain: The gain a split must exceed, measured as twice the reduction in log loss.
        min_leaf_rows: The minimum number of training rows on each side of a split.
        feature_share: The fraction of features sampled for each tree. With few labels, this
            prevents overfitting to one feature that separates the classes by chance.
        seed: The random seed for feature sampling.
    """

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 64
    l2: float = 1.0
    min_gain: float = 0.5
    min_leaf_rows: int = 2
    feature_share: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. ``features``, ``thresholds`` and ``leaves`` have one row per tree."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> "BoostedTrees":
        """Fit a model by minimizing log loss. With no training rows, it always predicts 0.5."""
        bin_edges = np.array(
            [_compute_bin_edges(column, config.bins) for column in samples.T]
        )
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
        )
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins, trees = np.full(len(labels), bias), []
        rng = np.random.default_rng(config.seed)
        for _ in range(config.trees):
            feature_ids = rng.permutation(len(bin_edges))[
                : math.ceil(config.feature_share * len(bin_edges))
            ]
            probs = _sigmoid(margins)
            derivatives = probs - labels, probs * (1 - probs)
            features, bins, leaves, leaf_ids = _grow_tree(
                binned[feature_ids], *derivatives, config
            )
            trees.append(
                (feature_ids[features], bin_edges[feature_ids[features], bins], leaves)
            )
            margins += leaves[leaf_ids]
        return cls(bias, *map(np.array, zip(*trees)))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        rows = np.arange(len(samples))[:, None]
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway from each quantile to the next value, padded with infinity."""
    edges = np.full(num_bins, np.inf)
    values = np.unique(column).astype(float)
    if len(values) > 1:
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        indices = np.unique(
            np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
        )
        edges[: len(indices)] = (values[indices] + values[indices + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, ...]:
    """Return each node's split feature and last left bin, the leaf values, and each row's leaf."""
    rows = np.arange(binned.shape[1])
    nodes, splits = np.zeros_like(rows), []
    for level in range(config.depth):
        flat_bins, total_bins = nodes * config.bins + binned, 2**level * config.bins
        histograms = [
            [
                np.bincount(feature_bins, weights, total_bins)
                for feature_bins in flat_bins
            ]
            for weights in (gradients, hessians, None)
        ]
        node_histograms = np.reshape(
            histograms, (3, len(binned), 2**level, -1)
        ).swapaxes(1, 2)
        features, bins = _find_best_splits(node_histograms, config)
        nodes = 2 * nodes + (binned[features[nodes], rows] > bins[nodes])
        splits.append((features, bins))
    grad_sums, hess_sums = (
        np.bincount(nodes, d, 2**config.depth) for d in (gradients, hessians)
    )
    leaves = -config.learning_rate * grad_sums / (hess_sums + config.l2)
    return *np.concatenate(splits, axis=1), leaves, nodes


def _find_best_splits(
    histograms: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best splits from gradient, hessian and count histograms by node, feature and bin."""

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(valid, score(left) + score(right) - score(parent), 0).reshape(
        len(valid), -1
    )
    features, bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(
        gains.max(axis=1) > config.min_gain, bins, config.bins - 1
    )
