"""Gradient-boosted trees that are fitted on a bounded sample and applied as a Spark expression.

The trees are oblivious: all nodes at a level share the same split. The split outcomes form the bits
of the leaf index, so evaluating a tree takes one array lookup instead of nested branches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """An oblivious tree. Each split pairs a feature index with the threshold it must exceed."""

    splits: tuple[tuple[int, int], ...]
    leaves: tuple[float, ...]

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of features."""
        leaf = np.zeros(len(features), np.int64)
        for feature, threshold in self.splits:
            leaf = 2 * leaf + (features[:, feature] > threshold)
        return np.array(self.leaves)[leaf]

    def expression(self, features: Column) -> Column:
        """Build a Spark expression for the leaf value of a feature array column."""
        leaf = F.lit(0)
        for feature, threshold in self.splits:
            leaf = 2 * leaf + (features[feature] > threshold).cast("int")
        return F.expr(f"array({', '.join(f'{value!r}D' for value in self.leaves)})")[
            leaf
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts the log-odds of label 1 as ``slope * margin + intercept``."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the tree outputs for each row."""
        return sum(
            (tree.apply(features) for tree in self.trees), np.zeros(len(features))
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Build a Spark expression for the probability of label 1 from a feature array column."""
        leaves = F.array(
            F.lit(0.0), *(tree.expression(features) for tree in self.trees)
        )
        margin = F.aggregate(leaves, F.lit(0.0), lambda acc, leaf: acc + leaf)
        return 1 / (1 + F.exp(-self.slope * margin - self.intercept))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out data with Platt scaling (Platt, 1999)."""
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return BoostedTrees(self.trees, *weights.tolist())


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 32,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees to integer features and 0/1 labels by Newton boosting of the logistic loss."""
    binned = [np.unique(column, return_inverse=True) for column in features.T]
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees if len(labels) else 0):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        leaf, splits = np.zeros(len(labels), np.int64), []
        for level in range(depth):
            gains = [
                _compute_split_gains(leaf, 1 << level, bins, residuals, hessians)
                for _, bins in binned
            ]
            feature = int(np.argmax([gain.max() for gain in gains]))
            threshold = int(binned[feature][0][gains[feature].argmax()])
            splits.append((feature, threshold))
            leaf = 2 * leaf + (features[:, feature] > threshold)
        resid_sum, hess_sum = (
            np.bincount(leaf, values, 1 << depth) for values in (residuals, hessians)
        )
        trees.append(
            Tree(
                tuple(splits),
                tuple(
                    (
                        learning_rate * resid_sum / (hess_sum + _L2_REGULARIZATION)
                    ).tolist()
                ),
            )
        )
        margins += trees[-1].apply(features)
    return BoostedTrees(tuple(trees))


def _compute_split_gains(
    leaf: np.ndarray,
    n_leaves: int,
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Score a split above each bin of a feature, summed over all leaves."""
    n_bins = bins.max() + 1
    resid_sum, hess_sum = (
        np.bincount(leaf * n_bins + bins, values, n_leaves * n_bins)
        .reshape(-1, n_bins)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    right_score = (resid_sum[:, -1:] - resid_sum) ** 2 / (
        hess_sum[:, -1:] - hess_sum + _L2_REGULARIZATION
    )
    return (resid_sum**2 / (hess_sum + _L2_REGULARIZATION) + right_score).sum(axis=0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
