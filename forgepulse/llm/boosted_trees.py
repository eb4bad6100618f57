"""Gradient-boosted regression trees for two classes, in numpy.

Small and deterministic: features are cut into bins once, and every tree grows
level by level on the gradients of the logistic loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees: at each inner node a feature and a threshold."""

    depth: int = 4
    rate: float = 0.3
    bias: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, features: np.ndarray, labels: np.ndarray, n_trees: int = 40) -> BoostedTrees:
        """Add ``n_trees`` trees that predict ``labels`` (0 or 1) from ``features``."""
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, features.T)], axis=1)
        logits = np.full(len(labels), self.bias)
        for _ in range(n_trees):
            chance = 1 / (1 + np.exp(-logits))
            tree = self._grow(binned, cuts, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            logits += self._apply(tree, features)
        return self

    def _grow(self, binned, cuts, gradient, curvature):
        n_inner = 2**self.depth - 1
        feature, threshold = np.zeros(n_inner, np.int64), np.full(n_inner, np.inf)
        node = np.zeros(len(gradient), np.int64)
        for level in range(self.depth):
            width, offset = 2**level, 2**level - 1
            place = node - offset
            best = np.full(width, 1e-6)
            for j, column_cuts in enumerate(cuts):
                key = place * BINS + binned[:, j]
                g = np.bincount(key, gradient, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(key, curvature, width * BINS).reshape(width, BINS).cumsum(axis=1)
                value = lambda g, h: g * g / (h + 1)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain = gain[:, :len(column_cuts)]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best):
                    best[k], feature[offset + k], threshold[offset + k] = top[k], j, column_cuts[at[k]]
            # A bin number at most i means a value at most cut i.
            chosen = feature[node]
            limit = np.array([np.searchsorted(cuts[feature[offset + k]], threshold[offset + k]) if
                              np.isfinite(threshold[offset + k]) else BINS for k in range(width)])
            node = 2 * node + 1 + (binned[np.arange(len(node)), chosen] > limit[place])
        leaf = node - n_inner
        g = np.bincount(leaf, gradient, 2**self.depth)
        h = np.bincount(leaf, curvature, 2**self.depth)
        return feature, threshold, self.rate * g / (h + 1)

    def _apply(self, tree, features: np.ndarray) -> np.ndarray:
        feature, threshold, values = tree
        node, rows = np.zeros(len(features), np.int64), np.arange(len(features))
        for _ in range(self.depth):
            node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
        return values[node - len(feature)]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        return self.bias + sum((self._apply(tree, features) for tree in self.trees), np.zeros(len(features)))
