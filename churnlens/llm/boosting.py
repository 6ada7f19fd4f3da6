"""Gradient-boosted trees on binned features, kept as flat arrays.

Training rows are a bounded sample, so fitting needs no cluster; scoring runs
inside Spark tasks and walks all rows of a batch down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees of one depth in level order: children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # go right if the value is larger
    leaf: np.ndarray       # trees x leaves, in log-odds
    start: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        result = np.full(len(features), self.start)
        rows, inner = np.arange(len(features)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(features), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            result += leaf[node - inner]
        return result


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit_trees(features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
              bins: int = 64, penalty: float = 5.0) -> Trees:
    """Fit trees to 0/1 labels by Newton steps over histograms of quantile bins.

    Without rows, or with one class only, every score is the smoothed share of 1.
    """
    n, width = features.shape
    share = (labels.sum() + 0.5) / (n + 1)
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if n == 0 or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, features[:, f]) for f, e in enumerate(edges)], axis=1)
    cells = binned + np.arange(width) * bins
    odds = np.full(n, model.start)
    for t in range(trees):
        p = probability(odds)
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, wide = 2 ** level - 1, width * bins
            at = ((node - first)[:, None] * wide + cells).ravel()
            g, h = (np.cumsum(np.bincount(at, np.repeat(x, width), 2 ** level * wide).reshape(-1, width, bins), axis=2)
                    for x in (gradient, weight))
            total_g, total_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + penalty) + (total_g - g) ** 2 / (total_h - h + penalty)
                    - total_g ** 2 / (total_h + penalty))
            best = gain.reshape(2 ** level, -1).argmax(axis=1)
            feature, bin_ = best // bins, best % bins
            for k, (f, b) in enumerate(zip(feature, bin_)):
                model.feature[t, first + k] = f
                if b < len(edges[f]):
                    model.threshold[t, first + k] = edges[f][b]
            node = 2 * node + 1 + (binned[np.arange(n), feature[node - first]] > bin_[node - first])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (gradient, weight))
        model.leaf[t] = rate * g / (h + penalty)
        odds += model.leaf[t][leaf]
    return model


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (score, probability) of the best non-decreasing calibration, to interpolate between."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
    for score, label in zip(scores[order].tolist(), labels[order].tolist()):
        blocks.append([label, 1, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    if not blocks:
        return np.array([0.0]), np.array([0.5])
    ones, rows, total = np.array(blocks).T
    # Half a row of either class keeps probabilities off 0 and 1.
    return total / rows, (ones + 0.5 * ones.sum() / rows.sum()) / (rows + 0.5)
