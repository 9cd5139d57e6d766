"""Cross-validated tuning, hold-out comparison and model choice.

A search scores every parameter combination by its mean error over hashed folds, each fold predicted by a
model fitted on the others. All combinations and folds of a family are fitted in one sweep: trees from a table
of binned cells (``tree_search``), linear and Huber regressions from shared sums (``linear_search``, ``huber_search``).
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoprank.operators.huber_search import fit_huber, line_errors
from shoprank.operators.linear_search import fit_linear
from shoprank.operators.models import BoostedParams, ForestParams, HuberParams, LinearParams, fold_of, metrics_row, regression_metrics
from shoprank.operators.tree_search import HOLD_OUT, CellTable, add_cells, fit_boosted, fit_forests, fold_errors
from shoprank.session import reliable_checkpoint

# Parameter grids of the three tuned families, in the order they are listed (ties in a
# search go to the earlier combination).
FOREST_GRID = [
    ForestParams(num_trees=t, max_depth=d, max_features=f, min_rows_per_leaf=leaf, min_rows_to_split=s)
    for t in (100, 1000) for d in (0, 80) for f in (1, 2) for leaf in (1, 3) for s in (2, 8)
]
BOOSTED_GRID = [
    BoostedParams(max_depth=d, learning_rate=lr, num_rounds=r, feature_fraction=ff)
    for d in (3, 6, 10) for lr in (0.01, 0.05, 0.1) for r in (100, 500, 1000) for ff in (0.3, 0.7)
]
HUBER_GRID = [
    HuberParams(alpha=a, epsilon=e, max_iter=m, tol=t)
    for a in (0.0001, 0.001, 0.01) for e in (1.35, 1.2, 1.4) for m in (100, 500) for t in (0.00001, 0.0001, 0.001)
]
FOREST_FOLDS, BOOSTED_FOLDS, HUBER_FOLDS = 15, 10, 10


def huber_random_grid(n: int = 10, seed: int = 123) -> list[HuberParams]:
    """``n`` distinct combinations of the Huber grid drawn with ``seed``."""
    return random.Random(seed).sample(HUBER_GRID, n)


class FoldedTable:
    """A training table with the fold of each row, joined and counted once for all fits over it."""

    def __init__(self, data: DataFrame, folds: DataFrame, key: str):
        self.rows = data.join(folds.select(key, "repeat", "fold"), key).cache()
        self.sizes = {(r["repeat"], r["fold"]): r["count"] for r in self.rows.groupBy("repeat", "fold").count().collect()}

    def train_size(self, fold: int, repeat: int = 1) -> int:
        """Number of rows outside the fold; 0 if the fold itself is empty, as there is nothing to score then."""
        if (repeat, fold) not in self.sizes:
            return 0
        return sum(n for (r, f), n in self.sizes.items() if r == repeat and f != fold)

    def split(self, fold: int, repeat: int = 1) -> tuple[DataFrame, DataFrame]:
        """Training and test rows."""
        rows, inside = self.rows.where(F.col("repeat") == repeat), F.col("fold") == fold
        return rows.where(~inside).drop("repeat", "fold"), rows.where(inside).drop("repeat", "fold")

    def score(self, make: Callable, fold: int, repeat: int = 1) -> dict | None:
        """Test metrics of the estimator that ``make`` returns for a number of training rows."""
        if not (n := self.train_size(fold, repeat)):
            return None
        train, test = self.split(fold, repeat)
        return metrics_row(make(n).fit(train).transform(test))


NO_SCORE = {"n": 0, "r2": None, "mae": None, "rmse": None}


class Fitted(NamedTuple):
    """A model fitted on all rows that are not held out."""

    importances: dict[str, float]  # of trees, or the slopes of a Huber regression
    splits: dict[str, int]
    gains: dict[str, float | None]  # mean gain of a split on the feature
    errors: dict  # n, r2, mae and rmse on the test rows


class Search:
    """Fits settings of a model family on a table of min-max scaled ``features`` and a ``label``, one row for each ``key``.

    Rows where ``held_out`` is true are never fitted on.
    """

    def __init__(self, table: DataFrame, key: str, features: Sequence[str], label: str, held_out: str | None = None, seed: int = 123):
        self.features, self.seed = list(features), seed
        out = F.col(held_out) if held_out else F.lit(False)
        columns = [F.col(key).alias("key"), *features, F.col(label).cast("double").alias("label"), out.alias("held_out"), "cell"]
        self.rows = reliable_checkpoint(table.sparkSession, add_cells(table, features).select(*columns))
        if self.rows.where("NOT held_out").isEmpty():
            raise ValueError("no training rows: a constant signal leaves the training table empty")

    def _folded(self, k: int) -> DataFrame:
        return self.rows.withColumn("fold", F.when(F.col("held_out"), HOLD_OUT).otherwise(fold_of("key", k, seed=self.seed)))

    def scores(self, family: str, grid: Sequence, k: int) -> dict[int, list[Row]]:
        """``n``, ``r2``, ``mae`` and ``rmse`` of each fold, by the place of a setting in ``grid``."""
        rows = self._folded(k)
        if family in LINE_FITS:
            errors = regression_metrics(line_errors(rows, self.features, LINE_FITS[family](rows, self.features, grid, range(k))), ["setting", "fold"])
        else:
            table = CellTable(rows, len(self.features))
            fits = reliable_checkpoint(rows.sparkSession, TREE_FITS[family](table, grid, table.folds))
            errors = fold_errors(table.rows, fits)
        scores = defaultdict(list)
        for r in errors.orderBy("setting", "fold").collect():
            scores[r["setting"]].append(r)
        return scores

    def means(self, family: str, grid: Sequence, k: int, metric: str = "r2") -> list[float | None]:
        """Mean of a metric over the folds, for each setting of ``grid``. Folds without a score are skipped."""
        scores = self.scores(family, grid, k)
        return [mean_score(scores[i], metric) for i in range(len(grid))]

    def best(self, family: str, grid: Sequence, k: int) -> tuple[list[float | None], int]:
        """Mean R² of each setting, and the place of the best one."""
        means = self.means(family, grid, k)
        return means, best_index(means)

    def fit(self, family: str, params, test: DataFrame | None = None) -> Fitted:
        """Fit one setting. ``test`` holds some of the rows, by default those held out."""
        rows, names = self._folded(1), self.features
        test = (rows.where("held_out") if test is None else test).withColumn("fold", F.lit(HOLD_OUT))
        if family == "huber":
            lines = fit_huber(rows, names, [params], [HOLD_OUT])
            return Fitted(dict(zip(names, lines[0, HOLD_OUT].slopes)), {}, {}, metrics_row(line_errors(test, names, lines)))
        fits = reliable_checkpoint(rows.sparkSession, TREE_FITS[family](CellTable(rows, len(names)), [params], [HOLD_OUT]))
        fit, errors = fits.select("gains", "splits").first(), fold_errors(test, fits).first()
        total = sum(fit["gains"]) or 1.0
        return Fitted(
            {f: g / total for f, g in zip(names, fit["gains"])}, {f: int(n) for f, n in zip(names, fit["splits"])},
            {f: g / n if n else None for f, g, n in zip(names, fit["gains"], fit["splits"])}, errors.asDict() if errors else NO_SCORE)


TREE_FITS = {"forest": fit_forests, "boosted": fit_boosted}
LINE_FITS = {"linear": fit_linear, "huber": fit_huber}


def mean_score(folds: Sequence[Row], metric: str) -> float | None:
    """Mean of a metric over the folds that have it, rounded, so that equal settings tie however Spark adds up their errors."""
    found = [r[metric] for r in folds if r[metric] is not None]
    return round(sum(found) / len(found), 12) if found else None


def best_index(means: Sequence[float | None]) -> int:
    """Highest mean, ties to the earlier combination."""
    best = None
    for i, m in enumerate(means):
        if m is not None and (best is None or m > means[best]):
            best = i
    if best is None:
        raise ValueError("no combination could be scored")
    return best


def search_rows(params: Sequence, means: Sequence[float | None], best: int, columns) -> list[tuple]:
    rows = []
    for i, (p, m) in enumerate(zip(params, means)):
        d = asdict(p)
        rows.append(tuple(d[c] for c in columns) + (m, i == best))
    return rows


#: The compared families with MLlib's default settings. MLlib takes the first boosted tree whole.
FAMILY_DEFAULTS = {
    "linear": ("linear", LinearParams()),
    "ridge": ("linear", LinearParams(penalty=1.0, of_sum=True)),
    "lasso": ("linear", LinearParams(penalty=1.0, l1_share=1.0)),
    "elastic_net": ("linear", LinearParams(penalty=1.0, l1_share=0.5)),
    "huber": ("huber", HuberParams()),
    "decision_tree": ("boosted", BoostedParams(max_depth=5, num_rounds=1, first_rate=1.0)),
    "random_forest": ("forest", ForestParams(num_trees=20, max_depth=5, max_features=1)),
    "boosted_trees": ("boosted", BoostedParams(max_depth=5, learning_rate=0.1, num_rounds=20, first_rate=1.0)),
}


# Tie order of the model choice, and whether its R² counts by absolute value.
FAMILY_ORDER = ("forest", "boosted", "huber")
ABSOLUTE_R2 = {"forest": True, "boosted": True, "huber": False}


def selection_score(family: str, r2: float | None, rule: str = "default") -> float | None:
    """The number the choice maximises: absolute R² for tree models under the default rule,
    signed R² under ``rule='r2'``, negated MAE is handled by ``choose_model``."""
    if r2 is None:
        return None
    return abs(r2) if rule == "default" and ABSOLUTE_R2[family] else r2


def choose_model(metrics: dict[str, dict], rule: str = "default") -> str:
    """Pick a family: highest selection score (or lowest MAE with ``rule='mae'``), ties in
    ``FAMILY_ORDER``."""
    best, best_value = None, None
    for family in FAMILY_ORDER:
        if family not in metrics:
            continue
        if rule == "mae":
            value = None if metrics[family]["mae"] is None else -metrics[family]["mae"]
        else:
            value = selection_score(family, metrics[family]["r2"], rule)
        if value is not None and (best_value is None or value > best_value):
            best, best_value = family, value
    if best is None:
        raise ValueError("no model has a hold-out score")
    return best


# A smaller plan: the same families and listed values, but forests of 100 trees, boosting up to 20
# rounds and 5 folds.
QUICK_TUNING = {
    "forest": ([p for p in FOREST_GRID if p.num_trees == 100], 5),
    "boosted": ([BoostedParams(max_depth=d, learning_rate=0.1, num_rounds=r, feature_fraction=ff)
                 for d in (3, 6) for r in (10, 20) for ff in (0.3, 0.7)], 5),
    "huber": ([p for p in HUBER_GRID if p.max_iter == 100 and p.tol == 0.0001], 5),
}
FULL_TUNING = {
    "forest": (FOREST_GRID, FOREST_FOLDS),
    "boosted": (BOOSTED_GRID, BOOSTED_FOLDS),
    "huber": (HUBER_GRID, HUBER_FOLDS),
}
