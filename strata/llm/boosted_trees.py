"""Histogram-based gradient-boosted decision trees for binary classification.

Every tree is complete, so an ensemble is stored as three 2D arrays and the children of node i are
2i + 1 and 2i + 2. Prediction is vectorized across all rows and trees, one level at a time.
"""

from dataclasses import dataclass

import numpy as np

from strata.llm.labelled import prior_log_odds, probability


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `penalty` is the L2 regularization strength for leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    penalty: float = 1.0


@dataclass(frozen=True)
class Ensemble:
    """A fitted model: each tree's split `features`, `thresholds` and leaf values (`leaves`).

    A row goes right if its feature value exceeds the threshold. Nodes that do not split have an
    infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return probability(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a feature's upper bin edges, placed at its quantiles and in its widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, num_bins - num_bins // 8 - 1), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    edges = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and split bin (the last to go left) for each node of a level.

    `grad_hess` holds each row's gradient and Hessian.
    """
    num_features = binned.shape[1]
    bin_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * params.bins + binned
    ).ravel()
    histograms = [
        np.bincount(
            bin_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * params.bins,
        )
        for values in grad_hess
    ]
    left_sums = np.reshape(
        histograms, (2, num_nodes, num_features, params.bins)
    ).cumsum(axis=3)
    total_sums = left_sums[..., -1:]

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.penalty)

    gains = (
        score_node(left_sums)
        + score_node(total_sums - left_sums)
        - score_node(total_sums)
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, params.bins - 1)


def fit_ensemble(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Ensemble:
    """Fit an ensemble by Newton boosting on the logistic loss. With no samples, it predicts 0.5.

    Each tree uses a random half of the features, so that no single feature dominates predictions.
    """
    num_internal_nodes = 2**params.depth - 1
    ensemble = Ensemble(
        prior_log_odds(labels.sum(), len(labels) - labels.sum()),
        np.zeros((params.trees, num_internal_nodes), np.int64),
        np.full((params.trees, num_internal_nodes), np.inf),
        np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return ensemble
    edges = np.array([_bin_edges(values, params.bins) for values in samples.T])
    all_binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
    )
    log_odds = np.full(len(samples), ensemble.base)
    rng = np.random.default_rng(0)

    for tree in range(params.trees):
        sampled_features = rng.permutation(len(edges))[: (len(edges) + 1) // 2]
        binned = all_binned[:, sampled_features]
        predicted = probability(log_odds)
        grad_hess = np.array([predicted - labels, predicted * (1 - predicted)])
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, grad_hess, params
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            ensemble.features[tree, level] = sampled_features[features]
            ensemble.thresholds[tree, level] = edges[
                sampled_features[features], split_bins
            ]
            nodes = 2 * nodes + (
                binned[np.arange(len(samples)), features[nodes]] > split_bins[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, values, num_internal_nodes + 1) for values in grad_hess
        )
        ensemble.leaves[tree] = (
            -params.learning_rate * gradient / (hessian + params.penalty)
        )
        log_odds += ensemble.leaves[tree, nodes]
    return ensemble
