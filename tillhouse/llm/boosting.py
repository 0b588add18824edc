"""Gradient-boosted trees trained on a bounded sample with small integer features and scored as a SQL expression."""

from dataclasses import dataclass

import numpy as np

# Features are counts from 0 to this value.
MAX_FEATURE_VALUE = 63

_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of label 1."""

    trees: tuple[Split | float, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            sum(
                (_predict(tree, features) for tree in self.trees),
                np.zeros(len(features)),
            )
        )

    def probability_sql(self, features: str) -> str:
        """Build a SQL expression for the probability of label 1, given a SQL array of features."""
        return f"1 / (1 + exp(-({' + '.join(_tree_to_sql(tree, features) for tree in self.trees)})))"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit `count` trees, minimizing the logistic loss with one Newton step per tree (Friedman, 2001)."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(count):
        probs = _sigmoid(log_odds)
        trees.append(
            _grow_tree(
                features,
                learning_rate * (labels - probs),
                probs * (1 - probs),
                max_depth,
            )
        )
        log_odds += _predict(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum() + _L2_REGULARIZATION
    leaf_value = round(float(residual_sum / hessian_sum), 4)
    if not depth:
        return leaf_value
    left_residual, left_hessian = (
        np.array(
            [
                np.bincount(column, weights, MAX_FEATURE_VALUE + 1).cumsum()
                for column in features.T
            ]
        )
        for weights in (residuals, hessians)
    )
    gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION) + (
        residual_sum - left_residual
    ) ** 2 / (hessian_sum - left_hessian)
    feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains[feature, threshold] < residual_sum**2 / hessian_sum + 1e-3:
        return leaf_value
    is_left = features[:, feature] <= threshold
    left, right = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(feature, threshold, left, right)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_left, _predict(tree.low, features), _predict(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    left_sql = _tree_to_sql(tree.low, features)
    right_sql = _tree_to_sql(tree.high, features)
    return f"IF({features}[{tree.feature}] <= {tree.at_most}, {left_sql}, {right_sql})"


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
