"""Gradient-boosted trees for a yes-or-no label, held in flat arrays, with monotonic features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """Complete trees of equal depth: node k's children are 2k+1 and 2k+2, and a row goes right above the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row; all rows go down a tree together."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_split(grad: np.ndarray, hess: np.ndarray, sign: np.ndarray, low: float, high: float, ridge: float) -> tuple[int, int, float]:
    """The feature, last bin to the left and middle value of the split that lowers the loss most; feature -1 if none does."""
    g, h = np.cumsum(grad, axis=1)[:, :-1], np.cumsum(hess, axis=1)[:, :-1]
    gr, hr = grad.sum(1, keepdims=True) - g, hess.sum(1, keepdims=True) - h
    left, right = np.clip(-g / (h + ridge), low, high), np.clip(-gr / (hr + ridge), low, high)
    loss = lambda value, a, b: a * value + (b + ridge) * value**2 / 2
    whole = np.clip(-grad[0].sum() / (hess[0].sum() + ridge), low, high)
    gain = loss(whole, grad[0].sum(), hess[0].sum()) - loss(left, g, h) - loss(right, gr, hr)
    gain[(h < 1) | (hr < 1) | (sign[:, None] * (right - left) < 0)] = 0
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    return (int(f), int(b), float(left[f, b] + right[f, b]) / 2) if gain[f, b] > 1e-6 else (-1, 0, 0.0)


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Fit trees to the logistic loss of ``y`` (0 or 1).

    ``monotone`` has +1 for a feature that may only raise the score, -1 for one that
    may only lower it, and 0 otherwise. A split on such a feature must order its
    sides, and all leaves below keep to their side of the middle.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner, score = 2**depth - 1, np.full(len(y), start)
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        limits = {0: (-4.0, 4.0)}
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            low, high = limits[k]
            sums = [np.stack([np.bincount(b[rows], w[rows], BINS) for b in bins]) for w in (grad, hess)]
            f, b, middle = _best_split(*sums, monotone, low, high, ridge) if len(rows) else (-1, 0, 0.0)
            limits[2 * k + 1] = limits[2 * k + 2] = (low, high)
            if f >= 0:
                features[t, k], thresholds[t, k] = f, edges[f][b] if b < len(edges[f]) else np.inf
                if monotone[f]:
                    limits[2 * k + 1 + (monotone[f] < 0)], limits[2 * k + 1 + (monotone[f] > 0)] = (low, middle), (middle, high)
            node[rows] = 2 * k + 1 + (x[rows, features[t, k]] > thresholds[t, k])
        place = node - inner
        g, h = np.bincount(place, grad, inner + 1), np.bincount(place, hess, inner + 1)
        low, high = np.array([limits[inner + k] for k in range(inner + 1)]).T
        leaves[t] = rate * np.clip(-g / (h + ridge), low, high)
        score += leaves[t][place]
    return Trees(features, thresholds, leaves, start)
