"""Small gradient-boosted trees with monotonic constraints, as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Full binary trees; children of node i are 2i + 1 and 2i + 2, leaves follow the inner nodes."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of the positive class."""
        total, inner, at = np.full(len(rows), self.start), self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def best_split(gradient: np.ndarray, weight: np.ndarray, signs: np.ndarray, low: float, high: float,
               least_weight: float) -> tuple[int, int, float, float] | None:
    """Feature, last bin on the left, and both sides' values, from histograms (feature, bin)."""
    g, w = gradient.cumsum(1), weight.cumsum(1)
    g_all, w_all = g[:, -1:], w[:, -1:]
    left = np.clip(g / (w + 1), low, high)
    right = np.clip((g_all - g) / (w_all - w + 1), low, high)
    gain = (g * left - (w + 1) * left ** 2 / 2 + (g_all - g) * right - (w_all - w + 1) * right ** 2 / 2
            - g_all ** 2 / (w_all + 1) / 2)
    allowed = (signs[:, None] * (right - left) >= 0) & (w >= least_weight) & (w_all - w >= least_weight)
    gain = np.where(allowed, gain, -np.inf)
    f, b = np.unravel_index(gain.argmax(), gain.shape)
    return (int(f), int(b), left[f, b], right[f, b]) if gain[f, b] > 1e-6 else None


def fit(rows: np.ndarray, labels: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, least_weight: float = 2.0) -> Forest:
    """Boost the log loss of 0/1 ``labels``.

    ``signs`` has 1 where the prediction may only rise with a feature, -1 where
    it may only fall, 0 for no constraint. Both sides of a constrained split
    keep to their side of its middle further down. Without rows, or with one
    class only, the forest predicts (nearly) a constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    forest = Forest(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, inner + 1)))
    if len(set(labels.tolist())) < 2:
        return forest
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)], 1)
    flat = bins + np.arange(rows.shape[1]) * BINS
    margin = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight, node = labels - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        values, limits = {0: 0.0}, {0: (-np.inf, np.inf)}
        for at in range(inner):
            here = np.flatnonzero(node == at)
            value, (low, high) = values[at], limits[at]
            histogram = lambda x: np.bincount(flat[here].ravel(), np.repeat(x[here], rows.shape[1]),
                                              rows.shape[1] * BINS).reshape(-1, BINS)
            split = best_split(histogram(gradient), histogram(weight), signs, low, high, least_weight)
            goes_right = np.zeros(len(here), bool)
            left, right, between = value, value, None
            if split:
                f, b, left, right = split
                forest.feature[tree, at] = f
                forest.threshold[tree, at] = edges[f][b] if b < len(edges[f]) else np.inf
                goes_right = bins[here, f] > b
                between = (left + right) / 2 if signs[f] else None
            node[here] = 2 * at + 1 + goes_right
            values[2 * at + 1], values[2 * at + 2] = left, right
            rising = between is None or right >= left
            limits[2 * at + 1] = (low, high) if between is None else (low, between) if rising else (between, high)
            limits[2 * at + 2] = (low, high) if between is None else (between, high) if rising else (low, between)
        forest.leaf[tree] = [rate * values[inner + i] for i in range(inner + 1)]
        margin += forest.leaf[tree][node - inner]
    return forest
