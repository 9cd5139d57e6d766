"""Penalised least squares for many settings and folds from one pass over the rows.

A fit needs nothing but sums of products. Each fold has its own, and those of the rows outside a fold are the total less
the fold's.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.operators.huber_search import Line
from shoprank.operators.models import LinearParams
from shoprank.operators.tree_search import HOLD_OUT


def _slopes(spread: np.ndarray, across: np.ndarray, most_l1: float, l2: float) -> tuple[np.ndarray, int]:
    """Slopes of the least half mean squared error plus penalties, from covariances, and the steps taken."""
    if not most_l1:
        return np.linalg.lstsq(spread + l2 * np.eye(len(across)), across, rcond=None)[0], 1
    slopes = np.zeros(len(across))
    for step in range(1, 10_001):
        before = slopes.copy()
        for i, room in enumerate(np.diag(spread) + l2):
            left = across[i] - spread[i] @ slopes + spread[i, i] * slopes[i]
            slopes[i] = np.sign(left) * max(abs(left) - most_l1, 0.0) / room if room > 0 else 0.0
        if np.abs(slopes - before).max() <= 1e-12:
            break
    return slopes, step


def fit_linear(rows: DataFrame, features: Sequence[str], settings: Sequence[LinearParams], folds: Sequence[int]) -> dict[tuple[int, int], Line]:
    """Fit every setting on the rows outside each fold: {(setting, fold): line}.

    Rows of the fold ``HOLD_OUT`` are never fitted on. Folds without any other rows are missing.
    """
    columns = [F.lit(1.0), *map(F.col, features), F.col("label")]
    products = F.array(*[F.sum(a * b) for a in columns for b in columns])
    found = rows.where(F.col("fold") != HOLD_OUT).groupBy("fold").agg(products.alias("sums")).orderBy("fold").collect()
    by_fold = {r["fold"]: np.array(r["sums"]).reshape(len(columns), -1) for r in found}
    lines = {}
    for fold in folds:
        others = [x for f, x in by_fold.items() if f != fold]
        if not others:
            continue
        means = sum(others) / (n := sum(others)[0, 0])
        spread, middle = means - np.outer(means[0], means[0]), means[0]
        # As in MLlib, the squared penalty is measured by the deviation of the labels.
        deviation = max(spread[-1, -1], 0.0) ** 0.5 or 1.0
        for k, p in enumerate(settings):
            penalty = p.penalty / n if p.of_sum else p.penalty
            slopes, steps = _slopes(spread[1:-1, 1:-1], spread[1:-1, -1], penalty * p.l1_share, penalty * (1 - p.l1_share) / deviation)
            lines[k, fold] = Line(float(middle[-1] - middle[1:-1] @ slopes), tuple(slopes.tolist()), steps)
    return lines
