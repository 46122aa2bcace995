"""Histogram gradient-boosted trees for a yes-or-no label, kept as flat arrays that numpy walks for many rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS = 60, 4, 64
LEARNING_RATE, PENALTY, LEAST_WEIGHT = 0.2, 1.0, 1.0


@dataclass
class BoostedTrees:
    """Complete binary trees: node k of a tree has the children 2k + 1 and 2k + 2; the last level holds values."""

    features: np.ndarray  # (trees, inner nodes)
    limits: np.ndarray  # (trees, inner nodes): rows above the limit go right
    values: np.ndarray  # (trees, leaves)
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row of features."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, values in zip(self.features, self.limits, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += values[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit trees by the logistic loss. Without rows of both labels every prediction is the share of label 1."""
    inner, leaves = (1 << depth) - 1, 1 << depth
    share = float(np.clip((labels.sum() + 1) / (len(labels) + 2), 1e-6, 1 - 1e-6))
    start = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    width = rows.shape[1]
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    bins = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    cells = bins + np.arange(width) * BINS
    total, made = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node, features, limits = np.zeros(len(rows), np.int64), np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            place = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            shape = (count, width, BINS)
            g = np.bincount(place, np.repeat(slope, width), count * width * BINS).reshape(shape).cumsum(axis=2)
            h = np.bincount(place, np.repeat(weight, width), count * width * BINS).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain[..., :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            useful = gain[np.arange(count), feature, cut] > 1e-9
            features[first : first + count] = feature
            limits[first : first + count] = np.where(useful, cuts[cut, feature], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
        leaf = node - inner
        values = LEARNING_RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + PENALTY)
        total += values[leaf]
        made.append((features, limits, values))
    return BoostedTrees(*(np.stack(x) for x in zip(*made, strict=True)), start)
