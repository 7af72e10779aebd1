"""Gradient-boosted trees for a yes-or-no label, kept as flat numpy arrays.

Every tree is complete: node i has the children 2i + 1 and 2i + 2, and a leaf above the last level
repeats its value below. So a batch of rows walks all trees with one array lookup per level.
A feature may be constrained to push the score only up (+1) or only down (-1).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """features, thresholds: (trees, inner nodes); values: (trees, leaves); base: score before any tree."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        score = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, values in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[at, features[node]] > thresholds[node])
            score += values[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    shrink: float = 5.0,
) -> Trees:
    """Fit on rows (n, features) and labels 0 or 1. One class only, or no rows, gives a constant score."""
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if len(np.unique(labels)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    codes = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)])
    score = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for parent in range(inner):
            low, high = limits[parent]
            limits[2 * parent + 1] = limits[2 * parent + 2] = (low, high)
            own = np.flatnonzero(node == parent)
            split = _best_split(codes[:, own], slope[own], bend[own], cuts, monotone, (low, high), shrink) if len(own) else None
            if split is None:
                node[own] = 2 * parent + 1
                continue
            feature, cut, left, right = split
            model.features[tree, parent], model.thresholds[tree, parent] = feature, cuts[feature][cut]
            node[own] = 2 * parent + 1 + (codes[feature, own] > cut)
            middle = (left + right) / 2
            if monotone[feature] > 0:
                limits[2 * parent + 1], limits[2 * parent + 2] = (low, middle), (middle, high)
            elif monotone[feature] < 0:
                limits[2 * parent + 1], limits[2 * parent + 2] = (middle, high), (low, middle)
        leaf = node - inner
        up = np.bincount(leaf, slope, inner + 1)
        down = np.bincount(leaf, bend, inner + 1) + shrink
        bounds = np.array([limits[inner + k] for k in range(inner + 1)])
        model.values[tree] = rate * np.clip(up / down, bounds[:, 0], bounds[:, 1])
        score += model.values[tree][leaf]
    return model


def _best_split(codes, slope, bend, cuts, monotone, limits, shrink):
    """The feature, cut and side values that gain most within the limits and constraints, or None."""
    best, found = 1e-6, None
    all_slope, all_bend = slope.sum(), bend.sum()
    whole = all_slope**2 / (all_bend + shrink)
    for feature, code in enumerate(codes):
        size = len(cuts[feature])
        if not size:
            continue
        up = np.cumsum(np.bincount(code, slope, size + 1))[:size]
        down = np.cumsum(np.bincount(code, bend, size + 1))[:size]
        left = np.clip(up / (down + shrink), *limits)
        right = np.clip((all_slope - up) / (all_bend - down + shrink), *limits)
        gain = left * (2 * up - left * (down + shrink)) + right * (2 * (all_slope - up) - right * (all_bend - down + shrink)) - whole
        gain[(monotone[feature] * (right - left) < 0) | (down < 1e-9) | (all_bend - down < 1e-9)] = -np.inf
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, left[cut], right[cut])
    return found
