"""Histogram gradient-boosted trees for a yes/no target, small enough to train on one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays: node ``k`` of a tree has the children ``2k + 1`` and ``2k + 2``.

    A row goes right where its ``feature`` exceeds the ``threshold``.
    """

    start: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a yes for each row of features."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    rows: np.ndarray,
    target: np.ndarray,
    trees: int = 120,
    depth: int = 4,
    rate: float = 0.1,
    bins: int = 64,
    smallest_leaf: float = 2.0,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees to logistic loss, choosing splits from histograms of gradients.

    ``smallest_leaf`` is the least sum of second derivatives on either side of
    a split, ``penalty`` the ridge penalty on leaf values.
    """
    n, width = rows.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1)
    cell = binned + np.arange(width) * bins
    limits = np.full((width, bins), np.inf)
    for k, e in enumerate(edges):
        limits[k, : len(e)] = e

    mean = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    model = BoostedTrees(
        float(np.log(mean / (1 - mean))),
        np.zeros((trees, 2**depth - 1), np.int64),
        np.full((trees, 2**depth - 1), np.inf),
        np.zeros((trees, 2**depth)),
    )
    total = np.full(n, model.start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        first, second = chance - target, chance * (1 - chance)
        node = np.zeros(n, np.int64)  # within its level
        for level in range(depth):
            nodes = 2**level
            at = (node[:, None] * (width * bins) + cell).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(at, np.repeat(first, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(at, np.repeat(second, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
            gain[(h < smallest_leaf) | (h_all - h < smallest_leaf) | np.isinf(limits)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, bin_ = np.divmod(best, bins)
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
            inner = slice(nodes - 1, 2 * nodes - 1)
            model.feature[t, inner] = feature
            model.threshold[t, inner] = np.where(split, limits[feature, bin_], np.inf)
            node = 2 * node + (split[node] & (binned[np.arange(n), feature[node]] > bin_[node]))
        g, h = (np.bincount(node, x, 2**depth) for x in (first, second))
        model.leaf[t] = -rate * g / (h + penalty)
        total += model.leaf[t, node]
    return model
