"""A generalised additive model with pairwise interactions, as lookup tables.

Cyclic boosting visits one feature after the other and adds a shallow tree that
sees only this feature's bins, so the sum of all trees is one table per feature.
Pairs of features then get tables of their own for what is left.  A score is the
logistic function of the tables' sum: one look-up and one addition per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def _leaf_values(grad: np.ndarray, hess: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """The best tree with up to ``leaves`` leaves over ordered bins, by greedy splits."""
    g, h = np.concatenate([[0], np.cumsum(grad)]), np.concatenate([[0], np.cumsum(hess)])

    def gain(a: int, b: int) -> tuple[float, int]:
        cut = np.arange(a + 1, b)
        if not len(cut):
            return 0.0, a
        left, right = (g[cut] - g[a]) ** 2 / (h[cut] - h[a] + smooth), (g[b] - g[cut]) ** 2 / (h[b] - h[cut] + smooth)
        best = int(np.argmax(left + right))
        return float((left + right)[best] - (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)), int(cut[best])

    parts = [(0, len(grad))]
    while len(parts) < leaves:
        options = [(*gain(a, b), i) for i, (a, b) in enumerate(parts)]
        best, cut, i = max(options)
        if best <= 1e-9:
            break
        a, b = parts[i]
        parts[i:i + 1] = [(a, cut), (cut, b)]
    out = np.zeros(len(grad))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + smooth)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and one table per feature and per chosen pair; missing values use the first bin."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 200, pair_rounds: int = 60,
            n_pairs: int = 6, leaves: int = 3, rate: float = 0.1, smooth: float = 5.0) -> "AdditiveModel":
        """Fit 0/1 labels.  Without rows every score is 0.5; with one class, close to it."""
        if not len(y):
            return cls([np.zeros(0)] * x.shape[1], 0.0, [np.zeros(1)] * x.shape[1])
        x = np.where(np.isnan(x), -np.inf, x)
        quantiles = np.linspace(0, 1, bins + 1)[1:-1]
        model = cls([np.unique(np.quantile(c, quantiles, method="lower")) for c in x.T])
        share = (y.sum() + 0.5) / (len(y) + 1)
        model.base = float(np.log(share / (1 - share)))
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        at = model._bins(x)
        raw = np.full(len(y), model.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-raw))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for i, table in enumerate(model.tables):
                grad, hess = (np.bincount(at[i], v, len(table)) for v in slopes())
                step = rate * _leaf_values(grad, hess, leaves, smooth)
                table += step
                raw += step[at[i]]

        grad, hess = slopes()
        left = {}
        for i, j in combinations(range(len(at)), 2):
            cell = at[i] * len(model.tables[j]) + at[j]
            g, h = np.bincount(cell, grad), np.bincount(cell, hess)
            left[i, j] = float((g ** 2 / (h + smooth)).sum())
        for i, j in sorted(left, key=left.get, reverse=True)[:n_pairs]:
            model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
        for _ in range(pair_rounds):
            for (i, j), table in model.pairs.items():
                cell = at[i] * table.shape[1] + at[j]
                grad, hess = (np.bincount(cell, v, table.size).reshape(table.shape) for v in slopes())
                step = rate * _pair_values(grad, hess, leaves, smooth)
                table += step
                raw += step[at[i], at[j]]
        return model

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T, strict=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        at = self._bins(np.where(np.isnan(x), -np.inf, x))
        raw = self.base + sum(t[b] for t, b in zip(self.tables, at, strict=True))
        for (i, j), table in self.pairs.items():
            raw = raw + table[at[i], at[j]]
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def _pair_values(grad: np.ndarray, hess: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Cut the first feature once where it helps most, then each side by the second feature."""
    g, h = np.cumsum(grad, 0), np.cumsum(hess, 0)
    best, out = -1.0, np.zeros(grad.shape)
    for cut in range(1, len(grad)):
        sides = [(g[cut - 1], h[cut - 1]), (g[-1] - g[cut - 1], h[-1] - h[cut - 1])]
        values = [_leaf_values(a, b, leaves - 1, smooth) for a, b in sides]
        gain = sum(float((v * a).sum()) for v, (a, _) in zip(values, sides, strict=True))
        if gain > best:
            best = gain
            out[:cut], out[cut:] = values
    return out
