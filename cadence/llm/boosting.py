"""Gradient-boosted trees over a bounded table of cases, as SQL expressions.

Training data is a table of distinct feature combinations with their counts.
Features are small whole numbers, so that table stays small however many
rows it sums up, and the trees are grown from counts over all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Tree:
    """Two levels of splits: feature and value of the root and of both sides, and four leaf scores."""

    splits: list[tuple[int, int]]
    scores: list[float]

    def side(self, rows: np.ndarray) -> np.ndarray:
        (f, at), (lf, lat), (rf, rat) = self.splits
        right = rows[:, f] > at
        return np.where(right, 2 + (rows[:, rf] > rat), rows[:, lf] > lat).astype(int)

    def column(self, features: list[Column]) -> Column:
        (f, at), (lf, lat), (rf, rat) = self.splits
        a, b, c, d = map(F.lit, self.scores)
        return F.when(features[f] > at, F.when(features[rf] > rat, d).otherwise(c)).otherwise(
            F.when(features[lf] > lat, b).otherwise(a)
        )


def _best_split(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int]:
    """The split with the largest second-order gain; ties go to the first feature and value."""
    best, choice = -1.0, (0, int(rows[:, 0].max()) if len(rows) else 0)
    for f in range(rows.shape[1]):
        for at in np.unique(rows[:, f])[:-1]:
            right = rows[:, f] > at
            gain = sum(slope[s].sum() ** 2 / (bend[s].sum() + 1) for s in (right, ~right))
            if gain > best + 1e-9:
                best, choice = gain, (f, int(at))
    return choice


def boost(rows: np.ndarray, positive: np.ndarray, total: np.ndarray, trees: int = 20, rate: float = 0.4) -> tuple[float, list[Tree]]:
    """Start value and trees whose sum is the log odds that a case is positive."""
    share = np.clip(positive.sum() / max(total.sum(), 1), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    value, grown = np.full(len(rows), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-value))
        slope, bend = positive - total * p, total * p * (1 - p)
        root = _best_split(rows, slope, bend)
        right = rows[:, root[0]] > root[1]
        tree = Tree([root, *(_best_split(rows[s], slope[s], bend[s]) for s in (~right, right))], [0.0] * 4)
        side = tree.side(rows)
        tree.scores = [float(rate * slope[side == k].sum() / (bend[side == k].sum() + 1)) for k in range(4)]
        value = value + np.array(tree.scores)[side]
        grown.append(tree)
    return base, grown


def probability(features: list[Column], base: float, trees: list[Tree]) -> Column:
    return 1 / (1 + F.exp(-sum((t.column(features) for t in trees), F.lit(base))))
