"""Fitting many settings of forests and boosted trees at once, over the folds of a cross-validation.

Features are sorted into bins, which turns the training rows into a table of cells of bounded size, whatever
the number of rows. Spark counts the cells of each fold, and for forests those of each sample with
replacement. The trees of all settings and folds then grow in tasks side by side (``trees``). A row's place
in a sample follows from a hash of its key and the tree, and labels are added up as whole numbers, so a
result depends neither on partitions nor on the size of the cluster.

A fit leaves out the rows of one fold, and those of the fold ``HOLD_OUT``, which no fit is trained on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import accumulate
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprank.operators.models import BoostedParams, ForestParams
from shoprank.operators.trees import BINS, UNLIMITED, Rules, Weights, boost, grow_alike, mixed
from shoprank.session import reliable_checkpoint, ship_package

HOLD_OUT = -1
#: Labels are added up in whole numbers of this many to one.
UNITS = 1 << 32
#: Trees of a forest that a task grows together, and the most pairs of a model and a cell that it does so for.
TREES_AT_ONCE, PAIRS_AT_ONCE = 10, 120_000
#: A task boosts trees for as many folds as make up so many pairs: fewer would waste time, more would leave other tasks without work.
PAIRS_BOOSTED = 10_000
#: One row for each setting and fold: predictions by cell, then for each feature its gain or importance and its number of splits.
FITS = "setting int, fold int, cells array<int>, predictions array<double>, gains array<double>, splits array<double>"


def _step(value: Column) -> Column:
    """Place of a number from 0 to 1 on a scale of some 20,000 steps, each 0.1% wide: fine enough to tell counts apart up to a billion."""
    return F.floor(F.log1p(F.greatest(value, F.lit(0.0)) * 1e9) * 1000).cast("int")


def add_cells(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``cell``, the combination of the bins of min-max scaled ``features``.

    Bins hold about equally many rows. A feature of no more than 32 different values gets a bin for each.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), _step(F.col(f)).alias("step")) for k, f in enumerate(features)]))
    counts = defaultdict(list)
    for r in rows.select(steps.alias("s")).groupBy("s.feature", "s.step").count().orderBy("feature", "step").collect():
        counts[r["feature"]].append((r["step"], r["count"]))
    cell = F.lit(0)
    for k, f in enumerate(features):
        found, firsts = counts[k], {}
        total = sum(n for _, n in found)
        before = accumulate((n for _, n in found), initial=0)
        for place, ((step, _), n) in enumerate(zip(found, before)):
            firsts.setdefault(place if len(found) <= BINS else n * BINS // total, step)
        later = [(_step(F.col(f)) >= step).cast("int") for step in list(firsts.values())[1:]]
        cell = cell * BINS + sum(later, F.lit(0))
    return rows.withColumn("cell", cell)


def _bins(cells: np.ndarray, features: int) -> np.ndarray:
    return np.stack([cells // BINS**k % BINS for k in reversed(range(features))], axis=1)


class CellTable:
    """Training rows by fold and cell. ``rows`` has ``key``, ``fold``, ``cell`` and ``label``."""

    def __init__(self, rows: DataFrame, features: int):
        self.spark, self.features = rows.sparkSession, features
        units = F.round(F.col("label") * UNITS).cast("long")
        self.rows = reliable_checkpoint(self.spark, rows.select("key", "fold", "cell", "label", units.alias("units")))
        # At most 32 to the power of the features for each fold.
        counts = self.rows.groupBy("fold", "cell").agg(F.count(F.lit(1)).alias("rows"), F.sum("units").alias("total")).toPandas()
        self.cells, place = np.unique(counts["cell"].to_numpy(np.int64), return_inverse=True)
        self.folds = sorted({*counts["fold"]} - {HOLD_OUT})
        self.counts, self.totals = np.zeros((2, len(self.folds) + 1, len(self.cells)))
        fold = counts["fold"].map({f: k for k, f in enumerate([*self.folds, HOLD_OUT])}).to_numpy(int)
        self.counts[fold, place], self.totals[fold, place] = counts["rows"], counts["total"] / UNITS

    def wanted(self, fold: int) -> np.ndarray:
        """Which cells a fit that leaves out this fold is asked about: the fold's own, or all if only the hold-out rows are left out."""
        return np.ones(len(self.cells), bool) if fold == HOLD_OUT else self.counts[self.folds.index(fold)] > 0


def _others(by_fold: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """Sums over all folds but one, for each of ``places``; the last place leaves out none. The fold is the second axis from the end."""
    padded = np.concatenate([by_fold, np.zeros_like(by_fold[..., :1, :])], axis=-2)
    return by_fold.sum(axis=-2, keepdims=True) - padded[..., list(places), :]


def _rules(p: ForestParams | BoostedParams, models: int, features: int) -> Rules:
    drawn = p.max_features if isinstance(p, ForestParams) else max(1, int(p.feature_fraction * features))
    least = (p.min_rows_per_leaf, p.min_rows_to_split) if isinstance(p, ForestParams) else (1, 2)
    return Rules(*(np.full(models, x) for x in (p.max_depth or UNLIMITED, drawn, *least)))


def fit_boosted(table: CellTable, settings: Sequence[BoostedParams], folds: Sequence[int]) -> DataFrame:
    """Fit boosted trees for every setting and left-out fold (``FITS``). Settings that differ only in their rounds share their trees."""
    alike, features, cells = defaultdict(list), table.features, table.cells
    for k, p in enumerate(settings):
        alike[replace(p, num_rounds=0)].append(k)
    folds, wanted = list(folds), [table.wanted(f) for f in folds]

    def at_once(p: BoostedParams) -> int:
        """Folds that a task takes. A tree only tells cells apart by the features that it draws."""
        return max(1, PAIRS_BOOSTED // min(len(cells), BINS ** int(_rules(p, 1, features).features[0])))

    # Deep trees take longest, so they come first.
    deepest = sorted(alike.items(), key=lambda t: (-t[0].max_depth, -t[0].feature_fraction))
    tasks = [(p, members, slice(a, a + at_once(p))) for p, members in deepest for a in range(0, len(folds), at_once(p))]
    places = [len(table.folds) if f == HOLD_OUT else table.folds.index(f) for f in folds]
    weight, total = (_others(x[:-1], places) for x in (table.counts, table.totals))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in pd.concat(batches)["id"]:
            p, members, part = tasks[task]
            rounds, mine = sorted({settings[k].num_rounds for k in members}), Weights(weight[part], weight[part], total[part])
            rules, seeds = _rules(p, len(mine.rows), features), np.full(len(mine.rows), p.seed, np.uint64)
            for done, trees in zip(rounds, boost(_bins(cells, features), mine, rules, seeds, p.learning_rate, rounds, p.first_rate)):
                yield pd.DataFrame([
                    (k, fold, cells[w], trees.predicted[m, w], trees.gains[m], trees.splits[m].astype(float))
                    for k in members if settings[k].num_rounds == done for m, (fold, w) in enumerate(zip(folds[part], wanted[part]))
                ], columns=["setting", "fold", "cells", "predictions", "gains", "splits"])

    ship_package(table.spark)
    return table.spark.range(0, len(tasks), 1, len(tasks)).mapInPandas(run, FITS)


def times_drawn(seed: int, tree: Column, key: Column) -> Column:
    """How often a row is in a tree's sample: a Poisson number of mean 1, from a hash of the tree and the row's key."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), tree, key), 11) / F.lit(float(1 << 53))
    return sum(((chance >= edge).cast("int") for edge in accumulate(exp(-1) / factorial(k) for k in range(12))), F.lit(0))


def fit_forests(table: CellTable, settings: Sequence[ForestParams], folds: Sequence[int]) -> DataFrame:
    """Fit a forest for every setting and left-out fold (``FITS``, with importances for gains).

    All settings of a seed share their samples, and a smaller forest is the beginning of a larger one.
    """
    alike, features, cells = defaultdict(list), table.features, table.cells
    for k, p in enumerate(settings):
        alike[replace(p, num_trees=0, max_depth=0, min_rows_to_split=0)].append(k)
    if len(seeds := {p.seed for p in settings}) != 1:
        raise ValueError("the settings of a search share one seed")
    seed, most = seeds.pop(), max(p.num_trees for p in settings)
    places = [len(table.folds) if f == HOLD_OUT else table.folds.index(f) for f in folds]
    folds, train, wanted = list(folds), table.folds, [table.wanted(f) for f in folds]

    tree = F.explode(F.sequence(F.lit(0), F.lit(most - 1)))
    rows = table.rows.where(F.col("fold") != HOLD_OUT).select("*", tree.alias("tree"))
    drawn = rows.withColumn("times", times_drawn(seed, F.col("tree"), F.col("key"))).where("times > 0")
    samples = drawn.groupBy("tree", "fold", "cell").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("times").alias("weight"), F.sum(F.col("times") * F.col("units")).alias("total"))

    def run(sample: pd.DataFrame) -> pd.DataFrame:
        first = sample["tree"].min() // TREES_AT_ONCE * TREES_AT_ONCE
        trees = min(TREES_AT_ONCE, most - first)
        at = (sample["tree"] - first, np.searchsorted(train, sample["fold"]), np.searchsorted(cells, sample["cell"]))
        sums = np.zeros((3, trees, len(train), len(cells)))
        for k, name in enumerate(("rows", "weight", "total")):
            sums[k][at] = sample[name]
        sums = _others(sums, places).reshape(3, trees * len(folds), len(cells))
        numbers, bins = np.repeat(first + np.arange(trees), len(folds)), _bins(cells, features)
        at_once, found = max(1, PAIRS_AT_ONCE // len(cells)), []
        for setting, members in alike.items():
            ends = sorted({(settings[k].max_depth or UNLIMITED, settings[k].min_rows_to_split) for k in members})
            grown = []
            for a in range(0, len(numbers), at_once):
                part = numbers[a : a + at_once]
                rules = [_rules(replace(setting, max_depth=depth, min_rows_to_split=rows), len(part), features) for depth, rows in ends]
                grown.append(grow_alike(bins, Weights(*sums[:, a : a + at_once]), rules, mixed(np.full(len(part), seed), part)))
            for end, trees_of in zip(ends, zip(*grown)):
                predicted, gains, splits = (np.concatenate([getattr(g, x) for g in trees_of]) for x in ("predicted", "gains", "splits"))
                shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), np.finfo(float).tiny)
                for k in (k for k in members if (settings[k].max_depth or UNLIMITED, settings[k].min_rows_to_split) == end):
                    mine = (numbers < settings[k].num_trees).reshape(trees, len(folds), 1)
                    if mine.any():
                        sides = [(x.reshape(trees, len(folds), -1) * mine).sum(axis=0) for x in (predicted, shares, splits)]
                        found += [(k, fold, cells[w], sides[0][m, w] / UNITS, sides[1][m], sides[2][m]) for m, (fold, w) in enumerate(zip(folds, wanted))]
        return pd.DataFrame(found, columns=["setting", "fold", "cells", "predictions", "gains", "splits"])

    ship_package(table.spark)
    dealt = samples.withColumn("part", F.floor(F.col("tree") / TREES_AT_ONCE)).repartition(-(-most // TREES_AT_ONCE), "part")
    parts = dealt.groupBy("part").applyInPandas(run, FITS)

    def summed(name: str) -> Column:
        """Place by place, over the parts of a forest."""
        lists = F.collect_list(name)
        return F.transform(F.sequence(F.lit(0), F.size(lists[0]) - 1), lambda i: F.aggregate(F.array_sort(F.transform(lists, lambda x: x[i])), F.lit(0.0), lambda a, x: a + x))

    trees = F.element_at(F.array(*[F.lit(float(p.num_trees)) for p in settings]), F.col("setting") + 1)
    whole = parts.groupBy("setting", "fold").agg(F.first("cells").alias("cells"), *[summed(c).alias(c) for c in ("predictions", "gains", "splits")])
    return whole.withColumns({c: F.transform(c, lambda x: x / trees) for c in ("predictions", "gains")})


def fold_errors(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """``n``, ``r2``, ``mae`` and ``rmse`` of each setting and fold, on the rows of the fold. R² is NULL for fewer than two rows or a constant label."""
    alike = rows.groupBy("fold", "cell", "label").agg(F.count(F.lit(1)).alias("n"))
    by_cell = fits.select("setting", "fold", F.inline(F.arrays_zip("cells", "predictions"))).withColumnRenamed("cells", "cell")
    n, label, error = F.col("n"), F.col("label"), F.col("label") - F.col("predictions")
    sums = alike.join(by_cell, ["fold", "cell"]).groupBy("setting", "fold").agg(
        F.sum("n").alias("n"), F.sum(n * label).alias("y"), F.sum(n * label * label).alias("yy"),
        F.min("label").alias("least"), F.max("label").alias("most"), F.sum(n * F.abs(error)).alias("e"), F.sum(n * error * error).alias("ee"))
    spread = F.col("yy") - F.col("y") * F.col("y") / n
    return sums.select("setting", "fold", "n", F.when(F.col("least") < F.col("most"), 1 - F.col("ee") / spread).alias("r2"), (F.col("e") / n).alias("mae"), F.sqrt(F.col("ee") / n).alias("rmse"))
