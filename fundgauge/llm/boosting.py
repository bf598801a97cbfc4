"""Gradient-boosted trees for binary classification, small enough to score inside a Python task.

MLlib's trees can only be scored in the JVM, which would require shuffling every DOM node to regroup
the scores by page. Here each tree uses histogram-based splits on half of the features and on rows
sampled in proportion to their gradients (Ke et al., 2017). Leaf values are then computed with a
Newton step over all rows.
"""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 5.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, stored one per array row.

    Node n branches to 2n + 1 if the feature value exceeds its threshold in ``cuts``, else to 2n.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds for each sample in a matrix of shape (n_features, n_samples)."""
        return sum(
            leaf_values[_leaf_indices(feature_matrix, *splits)]
            for *splits, leaf_values in zip(*self)
        )


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 150,
    depth: int = 7,
    learning_rate: float = 0.25,
    rows_per_tree: int = 20_000,
) -> BoostedTrees:
    """Fit an ensemble to a matrix of small integer features of shape (n_features, n_samples)."""
    rng = np.random.default_rng(0)
    logits = np.zeros(len(labels))
    trees = []
    for _ in range(num_trees):
        probs = (1 + np.tanh(logits / 2)) / 2
        gradient, hessian = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            1, (abs(gradient) + 1e-4) * rows_per_tree / (abs(gradient) + 1e-4).sum()
        )
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(feature_matrix))[
            : (len(feature_matrix) + 1) // 2
        ]
        weighted_stats = (
            values[sampled_rows] / sample_probs[sampled_rows]
            for values in (gradient, hessian)
        )
        subset_idx, thresholds = _find_best_splits(
            feature_matrix[np.ix_(feature_subset, sampled_rows)], *weighted_stats, depth
        )
        split_features = feature_subset[subset_idx]
        leaf_idx = _leaf_indices(feature_matrix, split_features, thresholds)
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, values, len(thresholds))
            for values in (gradient, hessian)
        )
        leaf_values = learning_rate * (grad_sum / (hess_sum + _L2_PENALTY)).clip(-4, 4)
        trees.append((split_features, thresholds, leaf_values))
        logits += leaf_values[leaf_idx]
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    feature_matrix: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    num_bins = int(feature_matrix.max(initial=0)) + 1
    sample_idx = np.arange(feature_matrix.shape[1])
    split_features = np.zeros(1 << depth, int)
    thresholds = np.zeros(1 << depth, np.uint8)
    node = np.ones(len(sample_idx), int)
    for width in 1 << np.arange(depth):
        bin_idx = (node - width) * num_bins + feature_matrix
        cum_grad, cum_hess = (
            np.array([np.bincount(row, values, width * num_bins) for row in bin_idx])
            .reshape(len(feature_matrix), width, num_bins)
            .cumsum(axis=2)
            for values in (gradient, hessian)
        )
        gains = cum_grad**2 / (cum_hess + _L2_PENALTY)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2_PENALTY
        )
        best_split = gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        split_features[width : 2 * width], thresholds[width : 2 * width] = np.divmod(
            best_split, num_bins
        )
        node = 2 * node + (
            feature_matrix[split_features[node], sample_idx] > thresholds[node]
        )
    return split_features, thresholds


def _leaf_indices(
    feature_matrix: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    sample_idx = np.arange(feature_matrix.shape[1])
    flat_values = feature_matrix.ravel()
    row_offsets = split_features * len(sample_idx)
    node = np.ones_like(sample_idx)
    for _ in range(len(thresholds).bit_length() - 1):
        node = 2 * node + (
            flat_values[row_offsets[node] + sample_idx] > thresholds[node]
        )
    return node - len(thresholds)
