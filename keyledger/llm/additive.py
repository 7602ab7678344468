"""A generalised additive model with pairwise interactions for two classes.

Each feature has a lookup table over its bins, and so have a few pairs of features; a score is the logistic
function of the sum of the looked-up values. The tables are learned by cyclic boosting: round after round,
every feature (then every pair) in turn gets a shallow tree fitted to what the others leave unexplained.
"""

from __future__ import annotations

import numpy as np


class AdditiveModel:
    """``fit`` learns from a feature matrix and 0/1 labels, ``score`` returns the probability of label 1."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 8, rounds: int = 120, rate: float = 0.2,
                 leaves: int = 4, penalty: float = 2.0):
        self.bins, self.pair_bins, self.n_pairs = bins, pair_bins, pairs
        self.rounds, self.rate, self.leaves, self.penalty = rounds, rate, leaves, penalty

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        self.cuts = [_cuts(x, self.bins) for x in features.T]
        self.pair_cuts = [_cuts(x, self.pair_bins) for x in features.T]
        places, coarse = _binned(features, self.cuts), _binned(features, self.pair_cuts)
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.start = float(np.log(rate / (1 - rate)))
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        if len(labels) == 0 or labels.min() == labels.max():
            return self
        total = np.full(len(labels), self.start)
        for _ in range(self.rounds):
            for place, table in zip(places, self.tables):
                total += self._boost(place, table, total, labels)
        self.pairs = self._strongest_pairs(coarse, total, labels)
        self.pair_tables = [np.zeros((len(self.pair_cuts[a]) + 1, len(self.pair_cuts[b]) + 1)) for a, b in self.pairs]
        for _ in range(self.rounds // 4):
            for (a, b), table in zip(self.pairs, self.pair_tables):
                step = self.rate * self._quadrants(coarse[a], coarse[b], table.shape, *_slopes(total, labels))[1]
                table += step
                total += step[coarse[a], coarse[b]]
        return self

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        for place, table in zip(_binned(features, self.cuts), self.tables):
            total += table[place]
        if self.pairs:
            coarse = _binned(features, self.pair_cuts)
            for (a, b), table in zip(self.pairs, self.pair_tables):
                total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))

    def _boost(self, place, table, total, labels) -> np.ndarray:
        """Fit one tree of a few leaves to a feature's bins; returns what it adds to each row."""
        slope, weight = _slopes(total, labels)
        slopes = np.concatenate(([0], np.cumsum(np.bincount(place, slope, len(table)))))
        weights = np.concatenate(([0], np.cumsum(np.bincount(place, weight, len(table)))))
        edges = [0, len(table)]
        while len(edges) <= self.leaves:
            best = max((self._best_cut(slopes, weights, a, b) for a, b in zip(edges, edges[1:])), default=(0, 0))
            if best[0] <= 1e-9:
                break
            edges = sorted([*edges, best[1]])
        at = np.array(edges)
        leaves = np.diff(slopes[at]) / (np.diff(weights[at]) + self.penalty)
        step = self.rate * np.repeat(leaves, np.diff(at))
        table += step
        return step[place]

    def _best_cut(self, slopes, weights, a, b) -> tuple[float, int]:
        if b - a < 2:
            return 0.0, a
        cut = np.arange(a + 1, b)
        gain = (self._gain(slopes[cut] - slopes[a], weights[cut] - weights[a])
                + self._gain(slopes[b] - slopes[cut], weights[b] - weights[cut])
                - self._gain(slopes[b] - slopes[a], weights[b] - weights[a]))
        return float(gain.max()), int(cut[gain.argmax()])

    def _gain(self, slope, weight):
        return slope ** 2 / (weight + self.penalty)

    def _quadrants(self, a, b, shape, slope, weight) -> tuple[float, np.ndarray]:
        """The best tree that cuts each of two features once: its gain and its values over the grid."""
        flat = a * shape[1] + b
        grids = []
        for x in (slope, weight):
            grid = np.zeros((shape[0] + 1, shape[1] + 1))
            grid[1:, 1:] = np.bincount(flat, x, shape[0] * shape[1]).reshape(shape).cumsum(0).cumsum(1)
            grids.append(grid)
        corner = [(g[1:-1, 1:-1], g[1:-1, -1:] - g[1:-1, 1:-1], g[-1:, 1:-1] - g[1:-1, 1:-1],
                   g[-1, -1] - g[1:-1, -1:] - g[-1:, 1:-1] + g[1:-1, 1:-1]) for g in grids]
        gain = sum(self._gain(s, w) for s, w in zip(*corner))
        if not gain.size:
            return 0.0, np.zeros(shape)
        i, j = np.unravel_index(gain.argmax(), gain.shape)
        value = [s[i, j] / (w[i, j] + self.penalty) for s, w in zip(*corner)]
        out = np.empty(shape)
        out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
        return float(gain[i, j]), out

    def _strongest_pairs(self, coarse, total, labels) -> list[tuple[int, int]]:
        slope, weight = _slopes(total, labels)
        gains = []
        for a in range(len(coarse)):
            for b in range(a + 1, len(coarse)):
                shape = (len(self.pair_cuts[a]) + 1, len(self.pair_cuts[b]) + 1)
                gains.append((self._quadrants(coarse[a], coarse[b], shape, slope, weight)[0], a, b))
        return [(a, b) for gain, a, b in sorted(gains, reverse=True)[:self.n_pairs] if gain > 0]


def _slopes(total: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-total))
    return labels - p, p * (1 - p)


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)


def _binned(features: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(c, x, side="right") for c, x in zip(cuts, features.T)]
