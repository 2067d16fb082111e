"""Histogram gradient-boosted trees in numpy.

Features are cut into quantile bins once; each level of a tree is grown from
per-node histograms of gradients.  Trees are complete binary trees of one
depth, stored as flat arrays, so a batch of rows walks all of them with a few
array operations per level and no Python object per node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``cut`` hold the inner nodes of each tree, ``leaf`` the leaves."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The chance that each row's label is 1."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].max(initial=0) < inner and len(x):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, ridge: float = 2.0) -> BoostedTrees:
    """Fit 0/1 labels by logistic loss.

    With no rows, or one kind of label only, every row gets the (smoothed)
    share of ones.
    """
    ones = float(y.sum())
    base = np.log((ones + 0.5) / (len(y) - ones + 0.5))
    inner = 2 ** depth - 1
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not 0 < ones < len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            start, nodes = 2 ** level - 1, 2 ** level
            best = np.full(nodes, 1e-6)
            place = (node - start) * bins
            for f in range(x.shape[1]):
                g = np.bincount(place + binned[:, f], gradient, nodes * bins).reshape(nodes, bins)
                h = np.bincount(place + binned[:, f], weight, nodes * bins).reshape(nodes, bins)
                left_g, left_h = np.cumsum(g, axis=1)[:, :-1], np.cumsum(h, axis=1)[:, :-1]
                all_g, all_h = g.sum(axis=1, keepdims=True), h.sum(axis=1, keepdims=True)
                gain = left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) \
                    - all_g ** 2 / (all_h + ridge)
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(nodes), at] > best)
                best[better] = gain[better, at[better]]
                model.feature[t, start + better] = f
                model.cut[t, start + better] = edges[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        total += model.leaf[t][leaf]
    return model
