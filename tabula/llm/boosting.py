"""Gradient-boosted trees over a bounded table of features, kept as flat node arrays.

A fitted ensemble is a handful of numpy arrays, so it travels inside a Spark
function and scores a whole batch of rows with a few vectorised steps per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def logistic(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -40, 40)))


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in shared arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row of ``x``."""
        rows = np.arange(len(x))[:, None]
        node = np.tile(self.roots, (len(x), 1))
        for _ in range(self.depth):
            low = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return self.base + self.value[node].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.margin(x))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 4,
              rate: float = 0.15, bins: int = 64, penalty: float = 1.0, least: float = 1.0) -> Trees:
    """Fit trees for the log odds of ``y`` (0 or 1).

    ``monotone`` has a sign per feature: 1 (the score may not fall as the
    feature rises), -1 (may not rise) or 0 (free). A split that breaks a sign is
    refused, and the midpoint of its two leaves bounds everything below it.
    With one class only, every row gets that class's smoothed rate.
    """
    n, width = x.shape
    signs = np.array(monotone)[:, None]
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for j in range(width)]
    code = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)], axis=1) if n else np.zeros((0, width), int)
    cell = code + np.arange(width) * bins
    rate_of_ones = (y.sum() + 0.5) / (n + 1.0)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    nodes: list[list] = []
    roots = []
    margin = np.full(n, base)

    def loss(g, h, w):
        return g * w + 0.5 * (h + penalty) * w * w

    def grow(rows, level, low, high) -> int:
        g, h = grad[rows], hess[rows]
        total_g, total_h = g.sum(), h.sum()
        weight = float(np.clip(-total_g / (total_h + penalty), low, high))
        me = len(nodes)
        nodes.append([0, np.inf, me, me, rate * weight])
        if level == depth or total_h < 2 * least:
            margin[rows] += rate * weight
            return me
        flat = cell[rows].ravel()
        left_g = np.bincount(flat, np.repeat(g, width), width * bins).reshape(width, bins).cumsum(axis=1)
        left_h = np.bincount(flat, np.repeat(h, width), width * bins).reshape(width, bins).cumsum(axis=1)
        right_g, right_h = total_g - left_g, total_h - left_h
        left_w = np.clip(-left_g / (left_h + penalty), low, high)
        right_w = np.clip(-right_g / (right_h + penalty), low, high)
        gain = loss(total_g, total_h, weight) - loss(left_g, left_h, left_w) - loss(right_g, right_h, right_w)
        gain[(left_h < least) | (right_h < least) | (signs * (right_w - left_w) < 0)] = -np.inf
        j, b = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[j, b] <= 1e-6 or b >= len(cuts[j]):
            margin[rows] += rate * weight
            return me
        middle = (left_w[j, b] + right_w[j, b]) / 2
        sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(monotone[j], ((low, high),) * 2)
        below = code[rows, j] <= b
        left = grow(rows[below], level + 1, *sides[0])
        right = grow(rows[~below], level + 1, *sides[1])
        nodes[me] = [j, cuts[j][b], left, right, 0.0]
        return me

    for _ in range(trees if 0 < y.sum() < n else 0):
        p = logistic(margin)
        grad, hess = p - y, np.maximum(p * (1 - p), 1e-6)
        roots.append(grow(np.arange(n), 0, -np.inf, np.inf))
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    return Trees(table[:, 0].astype(np.int32), table[:, 1], table[:, 2].astype(np.int32), table[:, 3].astype(np.int32),
                 table[:, 4], np.array(roots, dtype=np.int32), depth, base)


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing map from scores to observed rates, linear between its points."""

    score: np.ndarray
    rate: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return np.interp(x, self.score, self.rate)


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> Isotonic:
    """Pool neighbours whose observed rates fall until none do."""
    order = np.argsort(score, kind="stable")
    pools: list[list[float]] = []  # rows, ones, lowest score, highest score
    for s, one in zip(score[order], y[order]):
        pools.append([1.0, float(one), s, s])
        while len(pools) > 1 and (pools[-2][3] == pools[-1][2] or pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]):
            n, ones, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + ones, pools[-1][2], high]
    if not pools:
        return Isotonic(np.array([0.0]), np.array([0.5]))
    points = [(s, ones / n) for n, ones, low, high in pools for s in dict.fromkeys((low, high))]
    return Isotonic(np.array([p[0] for p in points]), np.array([p[1] for p in points]))
