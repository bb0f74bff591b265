"""Gradient-boosted trees for two classes.

Every tree asks the same question at all nodes of a level, so a row's leaf is a number
with one bit a level, and both fitting and scoring are a few array operations.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 5,
                 rate: float = 0.25, ridge: float = 2.0, bins: int = 32):
        quantiles = np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(self.edges, rows.T)], axis=1)
        width = rows.shape[1] * bins
        cells = binned + np.arange(rows.shape[1]) * bins
        self.trees, total = [], np.zeros(len(rows))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, bend = labels - p, p * (1 - p)
            leaf, questions = np.zeros(len(rows), dtype=np.int64), []
            for level in range(depth):
                place = (leaf[:, None] * width + cells).ravel()
                size = (1 << level) * width
                sums = [np.bincount(place, np.repeat(x, rows.shape[1]), size).reshape(-1, rows.shape[1], bins).cumsum(2)
                        for x in (slope, bend)]
                (g, h), (all_g, all_h) = sums, [x[:, :, -1:] for x in sums]
                gain = (g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge)).sum(0)
                feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
                questions.append((int(feature), int(cut)))
                leaf = leaf * 2 + (binned[:, feature] > cut)
            g, h = (np.bincount(leaf, x, 1 << depth) for x in (slope, bend))
            values = rate * g / (h + ridge)
            total += values[leaf]
            self.trees.append(([(f, self.edges[f][c] if c < len(self.edges[f]) else np.inf) for f, c in questions], values))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1."""
        columns, total = np.ascontiguousarray(rows.T), np.zeros(len(rows))
        for questions, values in self.trees:
            leaf = np.zeros(len(rows), dtype=np.int64)
            for feature, edge in questions:
                leaf = leaf * 2 + (columns[feature] > edge)
            total += values[leaf]
        return total
