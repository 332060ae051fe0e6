"""Exact nearest entries by a geometric near-neighbour access tree over integer vectors."""

from __future__ import annotations

import numpy as np

# Distances carry a relative rounding error far below this.
_SLACK = 1e-9


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer rows (whose squares fit 64 bits)."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


class MetricTree:
    """Finds the nearest entry of every query, the lowest index among ties.

    A node picks a few entries as split points, far from each other, and gives
    each other entry to the nearest one.  It keeps, for each split point, the range of
    its distances to every child's entries, the child's own split point included.
    A query's distance to one split point then rules out whole children: by the
    triangle inequality none of their entries can be as near as the best so far.
    The ranges are widened by more than the rounding error and compared strictly,
    so an entry at an equal distance is always met; which entry is nearest is
    decided by exact integers.
    """

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None, fanout: int = 4):
        """``entries`` is an integer matrix; ``members`` the rows that this (sub)tree covers."""
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        splits = [int(members[0])]
        to_splits = [squared_distances(entries[members], entries[splits[0]])]
        while len(splits) < min(fanout, len(members)):
            nearest = np.min(to_splits, axis=0)
            nearest[np.isin(members, splits)] = -1
            splits.append(int(members[np.argmax(nearest)]))
            to_splits.append(squared_distances(entries[members], entries[splits[-1]]))
        self.splits, distance = splits, np.sqrt(np.array(to_splits, float))
        home = np.argmin(to_splits, axis=0)
        home[np.searchsorted(members, splits)] = np.arange(len(splits))
        groups = [home == child for child in range(len(splits))]
        self.low = np.array([[d[g].min() for g in groups] for d in distance]) * (1 - _SLACK)
        self.high = np.array([[d[g].max() for g in groups] for d in distance]) * (1 + _SLACK)
        rest = [members[g & (members != split)] for g, split in zip(groups, splits)]
        self.children = [MetricTree(entries, r, fanout) if len(r) else None for r in rest]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and its exact squared distance, for every row of an integer matrix."""
        index = np.full(len(queries), len(self.entries))
        squared = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), index, squared)
        return index, squared

    def _search(self, queries: np.ndarray, rows: np.ndarray, index: np.ndarray, squared: np.ndarray) -> None:
        alive = np.ones((len(rows), len(self.splits)), bool)
        for i, split in enumerate(self.splits):
            here = np.flatnonzero(alive[:, i])
            who = rows[here]
            found = squared_distances(queries[who], self.entries[split])
            better = (found < squared[who]) | ((found == squared[who]) & (split < index[who]))
            index[who[better]], squared[who[better]] = split, found[better]
            distance, best = np.sqrt(found.astype(float)), np.sqrt(squared[who].astype(float))
            margin = (distance + best) * _SLACK
            alive[here] &= ~(((distance - best - margin)[:, None] > self.high[i]) |
                             ((distance + best + margin)[:, None] < self.low[i]))
        for i, child in enumerate(self.children):
            if child is not None and alive[:, i].any():
                child._search(queries, rows[alive[:, i]], index, squared)
