"""Gradient-boosted trees on small whole-number features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np

LEVELS = 32
DEPTH = 3


class BoostedTrees:
    """Probability of a yes from trees of three questions each; features are clipped to 0 to 31."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, calm: float = 1.0) -> None:
        x = self._levels(x)
        self.start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        self.features = np.zeros((trees, 2**DEPTH - 1), np.int64)
        self.cuts = np.full((trees, 2**DEPTH - 1), LEVELS)
        self.values = np.zeros((trees, 2**DEPTH))
        score = np.full(len(y), self.start)
        for tree in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            for node in range(2**DEPTH - 1):
                here = self._nodes(tree, x, int(np.log2(node + 1))) == node
                self._ask(tree, node, x[here], slope[here], bend[here], calm)
            leaf = self._nodes(tree, x, DEPTH) - (2**DEPTH - 1)
            sums = [np.bincount(leaf, weights, 2**DEPTH) for weights in (slope, bend)]
            self.values[tree] = rate * sums[0] / (sums[1] + calm)
            score += self.values[tree][leaf]

    @staticmethod
    def _levels(x: np.ndarray) -> np.ndarray:
        return np.clip(x, 0, LEVELS - 1).astype(np.int64)

    def _nodes(self, tree: int, x: np.ndarray, depth: int) -> np.ndarray:
        """The node each row reaches after ``depth`` questions; node n leads to 2n + 1 and 2n + 2."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, self.features[tree, node]] > self.cuts[tree, node])
        return node

    def _ask(self, tree: int, node: int, x: np.ndarray, slope: np.ndarray, bend: np.ndarray, calm: float) -> None:
        """Choose the feature and cut that lower the loss most; without one all rows go left."""
        places = (x + LEVELS * np.arange(x.shape[1])).ravel()
        totals = [
            np.bincount(places, np.repeat(w, x.shape[1]), LEVELS * x.shape[1]).reshape(-1, LEVELS).cumsum(axis=1)
            for w in (slope, bend)
        ]
        fit = lambda s, b: s**2 / (b + calm)
        gain = fit(*totals) + fit(slope.sum() - totals[0], bend.sum() - totals[1]) - fit(slope.sum(), bend.sum())
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] > 1e-6:
            self.features[tree, node], self.cuts[tree, node] = best

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        x, score = self._levels(x), np.full(len(x), self.start)
        for tree in range(len(self.values)):
            score += self.values[tree][self._nodes(tree, x, DEPTH) - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-score))
