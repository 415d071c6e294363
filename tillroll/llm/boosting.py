"""Gradient-boosted trees on histograms, for small training tables.

Columns are cut into quantile bins once, so a node's best split comes from
sums per bin. The fitted trees are flattened into arrays, and scoring walks
all rows down a tree together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """All trees end to end. A node sends ``x[column] <= limit`` to ``left``, the rest to ``left + 1``.

    A leaf points at itself with an infinite limit, so a walk can run on.
    """

    base: float
    depth: int
    roots: np.ndarray
    column: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of a feature matrix."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = self.left[node] + (rows[every, self.column[node]] > self.limit[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    least_weight: float = 1.0,
    shrink: float = 1.0,
) -> Forest:
    """Fit boosted trees to labels 0 and 1 by log loss.

    ``least_weight`` is the smallest hessian sum of a leaf and ``shrink`` the
    L2 penalty on its value. With no rows every score is 0.5; with one label
    only, scores stay at its smoothed share.
    """
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else [] for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], axis=1)
    total = np.full(len(rows), base)
    column, limit, left, value, roots = [], [], [], [], []

    def leaf(gradient: float, hessian: float) -> int:
        column.append(0)
        limit.append(np.inf)
        left.append(len(left))
        value.append(-rate * gradient / (hessian + shrink))
        return len(left) - 1

    for _ in range(trees if 0 < labels.sum() < len(labels) else 0):
        share = 1 / (1 + np.exp(-total))
        gradient, hessian = share - labels, share * (1 - share)
        roots.append(leaf(gradient.sum(), hessian.sum()))
        open_nodes = [(roots[-1], np.arange(len(rows)))]
        for _ in range(depth):
            grown = []
            for node, members in open_nodes:
                split = _best_split(binned[members], gradient[members], hessian[members], bins, least_weight, shrink)
                if split is None:
                    total[members] += value[node]
                    continue
                at, bin_ = split
                column[node], limit[node], left[node] = at, cuts[at][bin_], len(left)
                down = binned[members, at] <= bin_
                for part in (members[down], members[~down]):
                    grown.append((leaf(gradient[part].sum(), hessian[part].sum()), part))
            open_nodes = grown
        for node, members in open_nodes:
            total[members] += value[node]
    arrays = [np.array(column, int), np.array(limit), np.array(left, int), np.array(value)]
    return Forest(base, depth, np.array(roots, int), *arrays)


def _best_split(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, bins: int, least_weight: float, shrink: float
) -> tuple[int, int] | None:
    """Column and last bin of the left side of the split with the largest gain."""
    width = binned.shape[1]
    slot = (binned + np.arange(width) * bins).ravel()
    # Sums of everything up to each bin, per column.
    down = [np.bincount(slot, np.repeat(sums, width), width * bins).reshape(width, bins).cumsum(axis=1) for sums in (gradient, hessian)]
    up = [gradient.sum() - down[0], hessian.sum() - down[1]]
    gain = down[0] ** 2 / (down[1] + shrink) + up[0] ** 2 / (up[1] + shrink)
    gain[(down[1] < least_weight) | (up[1] < least_weight)] = -np.inf
    at, bin_ = np.unravel_index(np.argmax(gain), gain.shape)
    return (int(at), int(bin_)) if gain[at, bin_] > gradient.sum() ** 2 / (hessian.sum() + shrink) + 1e-6 else None
