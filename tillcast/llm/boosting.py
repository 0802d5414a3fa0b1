"""Gradient boosting step shared by both quality models: fit a shallow tree to the logistic loss on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

L2_REGULARIZATION = 1.0
MIN_GAIN = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with Laplace smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def compute_residuals_and_hessians(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual (negative gradient) and Hessian of the logistic loss for each row."""
    probabilities = sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def compute_bin_edges(features: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Compute up to ``n_bins - 1`` quantile bin edges per feature, each midway between adjacent observed values."""
    edges = []
    for column in np.sort(features, axis=0).T:
        distinct = np.unique(column)
        candidates = (
            column[np.arange(1, n_bins) * len(column) // n_bins]
            if len(distinct) > n_bins
            else distinct
        )
        indices = np.flatnonzero(np.isin(distinct[:-1], candidates))
        edges.append((distinct[indices] + distinct[indices + 1]) / 2)
    return edges


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return bin indices of shape ``(n_features, n_rows)``. Bin ``b`` covers ``(edges[b - 1], edges[b]]``."""
    return np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, features.T, strict=True)
        ]
    )


@dataclass(frozen=True)
class Node:
    """A tree node: a leaf whose ``value`` is a Newton step, or a split that routes bins <= ``cut`` to ``left``."""

    value: float
    feature: int = 0
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def predict(self, bins: np.ndarray) -> np.ndarray:
        if self.left is None:
            return np.full(bins.shape[1], self.value)
        return np.where(
            bins[self.feature] <= self.cut,
            self.left.predict(bins),
            self.right.predict(bins),
        )


def grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    constraints: np.ndarray | None = None,
    bounds: tuple[float, float] = (-np.inf, np.inf),
) -> Node:
    """Grow a tree with greedy histogram-based splits. If a feature's thresholds tie on gain, use the middle one.

    ``constraints`` holds a monotonic constraint per feature: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    A constrained split must satisfy its constraint, and the midpoint of its child values then bounds both subtrees.
    """

    def compute_step_and_gain(residual, hessian):
        step = np.clip(residual / (hessian + L2_REGULARIZATION), *bounds)
        return step, step * (2 * residual - step * (hessian + L2_REGULARIZATION))

    value, parent_gain = compute_step_and_gain(residuals.sum(), hessians.sum())
    if depth == 0 or not bins.any():
        return Node(float(value))
    constraints = np.zeros(len(bins)) if constraints is None else constraints
    n_bins = bins.max() + 1
    sums = np.array(
        [
            [np.bincount(row, stat, n_bins) for row in bins]
            for stat in (residuals, hessians)
        ]
    ).cumsum(2)
    (left, left_gain), (right, right_gain) = compute_step_and_gain(
        *sums
    ), compute_step_and_gain(*(sums[..., -1:] - sums))
    gains = np.where(
        constraints[:, None] * (right - left) >= 0,
        left_gain + right_gain - parent_gain,
        0,
    )
    if gains.max() < MIN_GAIN:
        return Node(float(value))

    feature = int(gains.max(axis=1).argmax())
    best_thresholds = np.flatnonzero(gains[feature] == gains.max())
    threshold = int(best_thresholds[len(best_thresholds) // 2])
    midpoint = (left[feature, threshold] + right[feature, threshold]) / 2
    lower = (bounds[0], midpoint)
    upper = (midpoint, bounds[1])
    child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
        int(constraints[feature])
    ]
    left_mask = bins[feature] <= threshold
    children = [
        grow_tree(
            bins.compress(mask, axis=1),
            residuals[mask],
            hessians[mask],
            depth - 1,
            constraints,
            node_bounds,
        )
        for mask, node_bounds in zip((left_mask, ~left_mask), child_bounds, strict=True)
    ]
    return Node(float(value), feature, threshold, *children)
