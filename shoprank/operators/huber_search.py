"""Outlier-resistant linear regression for many settings and folds in one sweep.

The fit minimises the sum of s + h(r / s) s over all rows, plus alpha times the squared slopes. r is a row's
error, s the scale of the errors, fitted as well, and h(x) is x squared up to epsilon and linear beyond.
As long as the same rows lie beyond epsilon scales, the best line follows from sums over the rows. A step
takes these sums, finds that line, and is halved if the line turns out worse because other rows now lie
beyond. One pass over the rows gives the sums for all settings and folds. Settings that differ only in
when they stop are read off the same path.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.operators.models import HuberParams
from shoprank.operators.tree_search import HOLD_OUT
from shoprank.session import ship_package


LEAST_SCALE = 1e-9


class Line(NamedTuple):
    intercept: float
    slopes: tuple[float, ...]
    steps: int


def _table(rows: DataFrame, given: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """Some thousand rows from the driver. As an Arrow table they need no Python worker."""
    return rows.sparkSession.createDataFrame(pa.table([pa.array(x) for x in zip(*given)] or [[]] * len(names), names))


class Sums(NamedTuple):
    """What a line leaves, over the rows that it is fitted on."""

    rows: float
    beyond: float  # rows whose error lies beyond the limit
    within_squares: float  # squared errors of the others
    beyond_errors: float  # size of the errors beyond
    signs: np.ndarray  # products of the sign of the errors beyond with 1 and the features
    products: np.ndarray  # of 1, the features and the label with each other, over the rows within the limit

    def loss(self, line: np.ndarray, alpha: float, epsilon: float) -> float:
        scale, slopes = line[-1], line[1:-1]
        return self.rows * scale + self.within_squares / scale + 2 * epsilon * self.beyond_errors - self.beyond * epsilon**2 * scale + alpha * slopes @ slopes

    def best_line(self, line: np.ndarray, alpha: float, epsilon: float) -> np.ndarray:
        """Intercept, slopes and scale of the least loss if the same rows stay beyond the limit."""
        left, right, squares = self.products[:-1, :-1], self.products[:-1, -1], self.products[-1, -1]
        room, scale, held = self.rows - self.beyond * epsilon**2, line[-1], np.diag([0.0] + [alpha] * (len(left) - 1))
        for _ in range(100):
            solved = np.linalg.lstsq(left + held * scale, right + epsilon * scale * self.signs, rcond=None)[0]
            # Where most errors lie beyond the limit, the scale is too small.
            found = np.sqrt(max(squares - 2 * solved @ right + solved @ left @ solved, 0.0) / room) if room > 0 else 2 * line[-1]
            before, scale = scale, max(found, LEAST_SCALE)
            if abs(scale - before) <= 1e-12 * scale:
                break
        return np.append(solved, scale)


def _sums(rows: DataFrame, features: Sequence[str], lines: dict[tuple, np.ndarray], folds: Sequence[int], in_repeat: int | None) -> dict[tuple, Sums]:
    """The sums for each ((alpha, epsilon), left-out fold)."""
    keys, columns = list(lines), [*features, "label"]
    # A line meets the rows of every fold but its own.
    meets = {f: [k for k, key in enumerate(keys) if f != key[1] and (in_repeat is None or f // in_repeat == key[1] // in_repeat)] for f in folds}
    if not any(meets.values()):
        return {}
    given = np.array([lines[key][:-1] for key in keys]).T
    most = np.array([lines[key][-1] * key[0][1] for key in keys])
    left, right = np.triu_indices(len(columns) + 1)
    signs, products = 4, 4 + len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(keys), products + len(left)))
        for batch in batches:
            table = np.stack([np.ones(batch.num_rows), *(batch[c].to_numpy(zero_copy_only=False) for c in columns)], axis=1)
            fold_of_row = batch["fold"].to_numpy(zero_copy_only=False)
            for fold in np.unique(fold_of_row):
                if not (models := meets.get(int(fold))):
                    continue
                x = table[fold_of_row == fold]
                errors = x[:, -1:] - x[:, :-1] @ given[:, models]
                beyond = np.abs(errors) > most[models]
                outer = np.where(beyond, errors, 0.0)
                within = (~beyond).astype(float)
                found[models] += np.concatenate([
                    np.stack([np.full(len(models), len(x)), beyond.sum(axis=0), ((errors - outer) ** 2).sum(axis=0), np.abs(outer).sum(axis=0)], axis=1),
                    np.sign(outer).T @ x[:, :-1], within.T @ (x[:, left] * x[:, right])], axis=1)
        met = np.flatnonzero(found[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), *map(pa.array, found[met].T)], ["model", *names])

    names = [f"s{i}" for i in range(products + len(left))]
    ship_package(rows.sparkSession)
    sums = rows.select("fold", *columns).mapInArrow(run, ", ".join(["model int", *(f"{c} double" for c in names)]))
    found = {}
    for model, *values in sums.groupBy("model").agg(*map(F.sum, names)).collect():
        square = np.zeros((len(columns) + 1,) * 2)
        square[left, right] = square[right, left] = values[products:]
        found[keys[model]] = Sums(*values[:signs], np.array(values[signs:products]), square)
    return found


def fit_huber(rows: DataFrame, features: Sequence[str], settings: Sequence[HuberParams], folds: Sequence[int],
              in_repeat: int | None = None) -> dict[tuple[int, int], Line]:
    """Fit every setting on the rows outside each fold: {(setting, fold): line}.

    ``rows`` has ``features``, ``label`` and ``fold``; rows of the fold ``HOLD_OUT`` are never fitted on. A fit stops when a
    step moves no coefficient by more than ``tol``, or after ``max_iter`` steps. Folds without any other rows are missing.

    If the rows are dealt into folds repeatedly, the folds are numbered on from repeat to repeat, ``in_repeat`` in each. A fit
    then takes the rows of its own repeat.
    """
    alike, trained = defaultdict(list), sorted({r["fold"] for r in rows.select("fold").distinct().collect()} - {HOLD_OUT})
    for k, p in enumerate(settings):
        alike[p.alpha, p.epsilon].append(k)
    # From no slope and a scale of 1, which min-max scaled labels never exceed, the first step is least squares.
    lines = {(key, f): np.array([0.0] * (len(features) + 1) + [1.0]) for key in alike for f in folds}
    best, found, step = {}, {}, 0
    while lines:
        step += 1
        sums = _sums(rows, features, lines, trained, in_repeat)
        lines = {key: line for key, line in lines.items() if key in sums}
        for key, line in list(lines.items()):
            (setting, fold), loss = key, sums[key].loss(line, *key[0])
            if key in best and loss > best[key][1] + 1e-12 * abs(best[key][1]):
                line = best[key][0]
                lines[key] = (line + lines[key]) / 2
            else:
                best[key] = line, loss
                lines[key] = sums[key].best_line(line, *setting)
            moved, waiting = np.abs(lines[key] - line).max(), [k for k in alike[setting] if (k, fold) not in found]
            for k in waiting:
                if moved <= settings[k].tol or step >= settings[k].max_iter:
                    found[k, fold] = Line(float(lines[key][0]), tuple(lines[key][1:-1].tolist()), step)
            if all((k, fold) in found for k in waiting):
                del lines[key]
    return found


def line_errors(rows: DataFrame, features: Sequence[str], lines: dict[tuple[int, int], Line]) -> DataFrame:
    """``rows`` of each line's own fold with its ``setting`` and ``prediction``."""
    slopes = [f"w{i}" for i in range(len(features))]
    given = [(k, f, line.intercept, *line.slopes) for (k, f), line in lines.items()]
    models = _table(rows, given, ["setting", "fold", "b", *slopes])
    prediction = F.col("b") + sum(F.col(w) * F.col(f) for w, f in zip(slopes, features))
    return rows.join(F.broadcast(models), "fold").withColumn("prediction", prediction).drop("b", *slopes)
