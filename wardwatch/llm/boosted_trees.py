"""Small gradient-boosted trees for binary labels, kept as flat numpy node arrays.

Every tree is a full binary tree of one depth, so node ``i`` has the children
``2i + 1`` and ``2i + 2`` and a whole batch walks all trees at once by index
arithmetic. Chosen features can be held monotonic: a split that breaks the
order is refused, and values below it stay on their side of its midpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a row goes right if its value is above
    leaf: np.ndarray       # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        row, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        for _ in range((inner + 1).bit_length() - 1):
            right = x[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaf[tree, node - inner].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 80, depth: int = 4,
        rate: float = 0.15, bins: int = 64, l2: float = 1.0, least: float = 5.0) -> BoostedTrees:
    """Fit on rows ``x`` and 0/1 labels ``y``; ``monotone`` has -1, 0 or 1 for each feature.

    ``least`` is the smallest sum of second derivatives a side of a split may have.
    """
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    codes = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    score, inner = np.full(n, base), 2 ** depth - 1
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        node, low, high = np.zeros(n, np.int64), np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            nodes = 2 ** level
            best, choice = np.full(nodes, 1e-6), [None] * nodes
            for f in range(width):
                cells = node * bins + codes[:, f]
                left_g = np.bincount(cells, g, nodes * bins).reshape(nodes, bins).cumsum(1)
                left_h = np.bincount(cells, h, nodes * bins).reshape(nodes, bins).cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                right_g, right_h = all_g - left_g, all_h - left_h
                a = np.clip(-left_g / (left_h + l2), low[:, None], high[:, None])
                b = np.clip(-right_g / (right_h + l2), low[:, None], high[:, None])
                gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - all_g**2 / (all_h + l2)
                gain[(left_h < least) | (right_h < least) | (monotone[f] * (b - a) < 0)] = 0
                cut = gain[:, : len(edges[f])].argmax(1) if len(edges[f]) else np.zeros(nodes, np.int64)
                for k in np.flatnonzero(gain[np.arange(nodes), cut] > best) if len(edges[f]) else ():
                    best[k] = gain[k, cut[k]]
                    choice[k] = (f, int(cut[k]), (a[k, cut[k]] + b[k, cut[k]]) / 2)
            low, high, right = np.repeat(low, 2), np.repeat(high, 2), np.zeros(n, np.int64)
            for k, found in enumerate(choice):
                if found is None:
                    continue
                f, cut, middle = found
                model.feature[t, nodes - 1 + k], model.threshold[t, nodes - 1 + k] = f, edges[f][cut]
                mine = node == k
                right[mine] = codes[mine, f] > cut
                if monotone[f] > 0:
                    high[2 * k], low[2 * k + 1] = middle, middle
                elif monotone[f] < 0:
                    low[2 * k], high[2 * k + 1] = middle, middle
            node = 2 * node + right
        total_g, total_h = np.bincount(node, g, inner + 1), np.bincount(node, h, inner + 1)
        model.leaf[t] = rate * np.clip(-total_g / (total_h + l2), low, high)
        score += model.leaf[t][node]
    return model
