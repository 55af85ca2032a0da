"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: node i has children 2i + 1 and 2i + 2; a row goes right where its value is over the node's limit."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all rows walking a tree together."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fit to rows ``x`` and labels ``y`` (0 or 1); without both labels every score is the (smoothed) share of ones.

    Each feature is cut into at most ``bins`` bins of equal counts. A level
    of a tree sums gradients per node, feature and bin, and each node takes
    the cut with the largest gain.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        trees = 0
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if trees else np.zeros(0) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)]) if trees else None
    out = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            size, first = 2**level, 2**level - 1
            best = np.full(size, 1e-6)
            bin_cut = np.full(size, bins)
            for f in range(width):
                place = (node - first) * bins + binned[f]
                g = np.cumsum(np.bincount(place, grad, size * bins).reshape(size, bins), 1)
                h = np.cumsum(np.bincount(place, hess, size * bins).reshape(size, bins), 1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                at = gain[:, : len(cuts[f])].argmax(1) if len(cuts[f]) else np.zeros(size, int)
                found = gain[np.arange(size), at] if len(cuts[f]) else np.zeros(size)
                better = found > best
                best[better], bin_cut[better] = found[better], at[better]
                out[0][t, first : first + size][better] = f
                out[1][t, first : first + size][better] = cuts[f][at[better]] if len(cuts[f]) else np.inf
            here = node - first
            node = 2 * node + 1 + (binned[out[0][t, node], np.arange(n)] > bin_cut[here])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (grad, hess))
        out[2][t] = rate * g / (h + smooth)
        total += out[2][t][node - inner]
    return Trees(*out, base)
