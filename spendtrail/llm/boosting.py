"""Gradient-boosted trees trained on aggregated label counts and scored as a column expression.

The trees are oblivious: all nodes at a given depth share the same split, so scoring a tree takes a
few comparisons and one array lookup. Features are integers from 0 to ``FEATURE_LEVELS - 1``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_LEVELS = 48


class LabelCounts(NamedTuple):
    """Distinct feature vectors with their positive and negative sample counts."""

    features: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray


class Tree(NamedTuple):
    """An oblivious tree: one ``(feature, threshold)`` per level and leaf values, left to right."""

    splits: tuple[tuple[int, int], ...]
    leaves: tuple[float, ...]

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each feature vector."""
        leaf_idx = np.zeros(len(features), int)
        for feature, threshold in self.splits:
            leaf_idx = 2 * leaf_idx + (features[:, feature] > threshold)
        return np.array(self.leaves)[leaf_idx]

    def as_sql(self) -> str:
        """Serialize the tree as a SQL struct literal."""
        splits = ", ".join(
            f"named_struct('feature', {f}, 'limit', {n})" for f, n in self.splits
        )
        leaves = ", ".join(f"{value}D" for value in self.leaves)
        return f"named_struct('splits', array({splits}), 'leaves', array({leaves}))"


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _fit_tree(
    features: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Fit a tree as one Newton step on the logistic loss, choosing splits from histograms."""
    n_features = features.shape[1]
    leaf_idx, splits = np.zeros(len(features), int), []
    for level in range(depth):
        shape = (1 << level, n_features, FEATURE_LEVELS)
        bin_idx = np.ravel_multi_index(
            (leaf_idx[:, None], np.arange(n_features), features), shape
        )
        grad_sum, hess_sum = (
            np.bincount(bin_idx.ravel(), np.repeat(weights, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (grad, hess)
        )
        gain = grad_sum**2 / (hess_sum + 1)
        gain += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + 1
        )
        feature, threshold = divmod(int(gain.sum(axis=0).argmax()), FEATURE_LEVELS)
        splits.append((feature, threshold))
        leaf_idx = 2 * leaf_idx + (features[:, feature] > threshold)
    grad_sum, hess_sum = (
        np.bincount(leaf_idx, weights, 1 << depth) for weights in (grad, hess)
    )
    return Tree(
        tuple(splits),
        tuple((-learning_rate * grad_sum / (hess_sum + 1)).round(4).tolist()),
    )


def _fit_platt_scaling(margin: np.ndarray, holdout: LabelCounts) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using damped Newton steps."""
    _, n_pos, n_neg = holdout
    targets = n_pos * (n_pos.sum() + 1) / (n_pos.sum() + 2) + n_neg / (n_neg.sum() + 2)
    counts = n_pos + n_neg
    design = np.column_stack([margin, np.ones_like(margin)])
    coefficients = np.zeros(2)
    for _ in range(50):
        prob = _sigmoid(design @ coefficients)
        hessian = design.T * (counts * prob * (1 - prob)) @ design + np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (counts * prob - targets))
    return float(coefficients[0]), float(coefficients[1])


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted tree ensemble with probabilities calibrated by Platt scaling."""

    trees: tuple[Tree, ...]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        training: LabelCounts,
        holdout: LabelCounts,
        n_trees: int = 40,
        depth: int = 6,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble on ``training``, then calibrate it on ``holdout``."""
        counts = training.positives + training.negatives
        margin, trees = np.zeros(len(counts)), []
        for _ in range(n_trees):
            prob = _sigmoid(margin)
            grad = counts * prob - training.positives
            hess = counts * prob * (1 - prob)
            trees.append(_fit_tree(training.features, grad, hess, depth, learning_rate))
            margin += trees[-1].values(training.features)
        holdout_margin = sum(tree.values(holdout.features) for tree in trees)
        return cls(tuple(trees), *_fit_platt_scaling(holdout_margin, holdout))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the calibrated probability for each feature vector."""
        margin = sum(tree.values(features) for tree in self.trees)
        return _sigmoid(self.slope * margin + self.intercept)

    def probability(self, features: Column) -> Column:
        """Build the calibrated probability expression for a feature array column."""

        def score_tree(tree: Column) -> Column:
            def apply_split(leaf_idx: Column, split: Column) -> Column:
                return 2 * leaf_idx + (
                    features[split["feature"]] > split["limit"]
                ).cast("int")

            return tree["leaves"][F.aggregate(tree["splits"], F.lit(0), apply_split)]

        trees = F.expr(f"array({', '.join(tree.as_sql() for tree in self.trees)})")
        margin = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + score_tree(tree)
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))
