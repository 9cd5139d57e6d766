"""Searches over many settings at once, against plain fits of single ones."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprank.operators import huber_search, tree_search, trees
from shoprank.operators.huber_search import fit_huber
from shoprank.operators.models import BoostedParams, ForestParams, HuberParams, assemble, family_defaults, fold_of, huber, metrics_row
from shoprank.operators.tree_search import HOLD_OUT, PAIRS_AT_ONCE, CellTable, add_cells, fit_boosted, fit_forests, fold_errors
from shoprank.operators.trees import UNLIMITED, Rules, Weights, boost, grow, grow_alike
from shoprank.operators.tuning import BOOSTED_GRID, FAMILY_DEFAULTS, FOREST_GRID, HUBER_GRID, Search
from shoprank.plans import learning

FEATURES = ["clicks", "wishlist", "cart"]


@pytest.fixture(scope="module")
def planted(spark):
    """Wishlist counts most and clicks least; a few labels are far off."""
    draw = np.random.default_rng(3)
    x = np.round(draw.random((300, 3)), 2)
    y = 0.05 * x[:, 0] + 0.6 * x[:, 1] + 0.2 * x[:, 2] + draw.normal(0, 0.01, 300) + (np.arange(300) % 25 == 0) * 0.3
    rows = [(i, *map(float, r), float(min(max(t, 0), 1)), i % 7 == 0) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, clicks double, wishlist double, cart double, label double, test boolean").cache()


def plain_tree(bins, y, weight, depth, per_leaf, to_split):
    """Prediction of every row by a tree that tries all features; the first best split wins."""
    mean, n = (weight @ y) / weight.sum(), (weight > 0).sum()
    best, result = 1e-9, np.full(len(y), mean)
    if depth == 0 or n < to_split:
        return result
    for f in range(bins.shape[1]):
        for edge in np.unique(bins[:, f])[:-1]:
            left = bins[:, f] <= edge
            if min((weight[left] > 0).sum(), (weight[~left] > 0).sum()) < max(per_leaf, 1):
                continue
            gain = sum((weight[s] @ y[s]) ** 2 / weight[s].sum() for s in (left, ~left)) - (weight @ y) ** 2 / weight.sum()
            if gain > best + 1e-9:
                best, split = gain, left
    if best > 1e-9:
        for side in (split, ~split):
            result[side] = plain_tree(bins[side], y[side], weight[side], depth - 1, per_leaf, to_split)
    return result


@pytest.mark.parametrize("depth, per_leaf, to_split", [(UNLIMITED, 1, 2), (3, 1, 2), (UNLIMITED, 4, 2), (UNLIMITED, 1, 12)])
def test_trees_equal_plain_ones(depth, per_leaf, to_split):
    draw = np.random.default_rng(1)
    bins, y = draw.integers(0, 8, (60, 3)), draw.normal(0, 1, 60)
    weight = draw.poisson(1, (5, 60))
    rules = Rules(*(np.full(5, v) for v in (depth, 3, per_leaf, to_split)))
    grown = grow(bins, Weights(weight > 0, weight, weight * y), rules, np.arange(5))
    for got, w in zip(grown.predicted, weight):
        assert np.allclose(got[w > 0], plain_tree(bins, y, w, depth, per_leaf, to_split)[w > 0])


@pytest.mark.parametrize("features", [1, 2, 3])
def test_trees_that_end_differently_are_grown_once(features):
    draw = np.random.default_rng(2)
    bins, weight = draw.integers(0, 32, (400, 3)), draw.poisson(1, (5, 400))
    weights = Weights(weight > 0, weight, weight * draw.integers(0, 1000, 400))
    alike = [Rules(*(np.full(5, v) for v in (depth, features, 2, to_split))) for depth in (UNLIMITED, 4) for to_split in (2, 9, 40)]
    found = grow_alike(bins, weights, alike, np.arange(5))
    for rules, got in zip(alike, found, strict=True):
        want = grow(bins, weights, rules, np.arange(5))
        assert np.array_equal(got.predicted, want.predicted) and np.array_equal(got.splits, want.splits) and np.allclose(got.gains, want.gains)
    assert len({t.splits.sum() for t in found}) == len(alike)


def test_trees_grown_together_take_bounded_memory():
    draw, models = np.random.default_rng(1), 4
    bins = draw.integers(0, 32, (PAIRS_AT_ONCE // models, 3))
    weight = draw.poisson(1, (models, len(bins))).astype(float)
    tracemalloc.start()
    try:
        grow(bins, Weights(weight, weight, weight * draw.random(len(bins))), Rules(*(np.full(models, v) for v in (6, 2, 1, 2))), np.arange(models))
        peak = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert peak < 150, f"{peak:.0f} MB"


def test_boosting_goes_on_from_what_is_left():
    draw = np.random.default_rng(1)
    bins, y, n = draw.integers(0, 8, (60, 3)), draw.normal(0, 1, 60), np.ones((1, 60))
    rules = Rules(*(np.full(1, v) for v in (2, 3, 1, 2)))
    short, long = boost(bins, Weights(n, n, n * y), rules, np.arange(1), 0.5, (1, 3))
    want = np.full(60, y.mean())
    for done in range(3):
        want = want + 0.5 * plain_tree(bins, y - want, n[0], 2, 1, 2)
        if done == 0:
            assert np.allclose(short.predicted[0], want)
    assert np.allclose(long.predicted[0], want)


def test_few_values_have_a_bin_each_and_many_share_evenly(spark):
    rows = spark.range(3200).select((F.col("id") % 20 / 1e8).alias("few"), (F.col("id") / 3200).alias("many"))
    cells = add_cells(rows, ["few", "many"]).select("few", "many", F.floor(F.col("cell") / 32).alias("a"), (F.col("cell") % 32).alias("b"))
    assert cells.select("few", "a").distinct().count() == cells.select("a").distinct().count() == 20
    sizes = [r["count"] for r in cells.groupBy("b").count().collect()]
    assert len(sizes) == 32 and min(sizes) > 90 and max(sizes) < 110


def _folded(planted, partitions):
    rows = add_cells(planted, FEATURES).withColumns({"key": F.col("id"), "fold": F.when(F.col("test"), HOLD_OUT).otherwise(F.col("id") % 3).cast("int")})
    return rows.repartition(partitions)


def test_forests_do_not_depend_on_partitions(planted):
    grid = [ForestParams(num_trees=t, max_depth=d, max_features=2, min_rows_to_split=s) for t in (5, 25) for d in (0, 3, 80) for s in (2, 30)]
    found = []
    for partitions in (2, 50):
        table = CellTable(_folded(planted, partitions), 3)
        found.append({tuple(r[:2]): tuple(r)[2:] for r in fit_forests(table, grid, [0, 1, 2, HOLD_OUT]).collect()})
    assert found[0] == found[1] and len(found[0]) == 4 * len(grid)
    of = {p: found[0][k, 0][1] for k, p in enumerate(grid)}
    # Limits of 0 and 80 mean the same here; every other setting makes a difference.
    assert len({tuple(x) for x in of.values()}) == len(grid) * 2 // 3
    importances = found[0][len(grid) - 2, HOLD_OUT][2]
    assert math.isclose(sum(importances), 1.0) and importances[1] == max(importances)


def test_boosted_folds_can_be_fitted_in_tasks_of_their_own(planted, monkeypatch):
    table, grid = CellTable(_folded(planted, 3), 3), [BoostedParams(max_depth=d, num_rounds=n, feature_fraction=0.7) for d in (2, 4) for n in (3, 8)]
    found = []
    for pairs, tasks in ((10**6, 2), (1, 8)):
        monkeypatch.setattr(tree_search, "PAIRS_BOOSTED", pairs)
        fits = fit_boosted(table, grid, [0, 1, 2, HOLD_OUT])
        assert fits.rdd.getNumPartitions() == tasks
        found.append({(r.setting, r.fold): r for r in fits.collect()})
    assert found[0].keys() == found[1].keys() and len(found[0]) == 4 * len(grid)
    assert all(np.allclose(r.predictions, found[1][k].predictions) for k, r in found[0].items())


def test_fold_errors_are_those_of_the_rows(planted):
    table = CellTable(_folded(planted, 3), 3)
    fits = fit_boosted(table, [BoostedParams(max_depth=3, learning_rate=0.1, num_rounds=20)], [0, 1, 2]).collect()
    by_cell = {(r.fold, c): p for r in fits for c, p in zip(r.cells, r.predictions)}
    rows = [(r.fold, r.label, by_cell[r.fold, r.cell]) for r in table.rows.where("fold >= 0").collect()]
    for e in fold_errors(table.rows, table.spark.createDataFrame(fits)).collect():
        y, p = np.array([r[1:] for r in rows if r[0] == e.fold]).T
        want = (len(y), 1 - ((y - p) ** 2).mean() / y.var(), np.abs(y - p).mean(), ((y - p) ** 2).mean() ** 0.5)
        assert np.allclose((e.n, e.r2, e.mae, e.rmse), want) and e.r2 > 0.5


def test_huber_sweep_equals_single_fits(planted):
    rows = planted.select(*FEATURES, "label", (F.col("id") % 3).cast("int").alias("fold"))
    grid = [HuberParams(alpha=a, epsilon=e, max_iter=m, tol=1e-9) for a in (0.0001, 0.5) for e in (1.35, 1.1) for m in (1, 200)]
    lines = fit_huber(rows, FEATURES, grid, range(3))
    assert len(lines) == 3 * len(grid)
    for (k, fold), line in lines.items():
        if fold == k % 3:
            assert np.allclose(line.slopes, fit_huber(rows, FEATURES, [grid[k]], [fold])[0, fold].slopes, atol=1e-6)
        if grid[k].max_iter == 1:
            assert line.steps == 1 and not np.allclose(line.slopes, lines[k + 1, fold].slopes, atol=1e-4)
        elif fold == 0:  # the same objective, minimised by another solver
            train = assemble(rows.where("fold <> 0"), FEATURES, "label")
            other = huber(grid[k], train.count()).fit(train)
            assert np.allclose([line.intercept, *line.slopes], [other.intercept, *other.coefficients], atol=1e-4)


def test_compared_families_are_those_of_mllib(planted):
    search, train = Search(planted, "id", FEATURES, "label"), assemble(planted.withColumn("fold", fold_of("id", 3)), FEATURES, "label", keep=("fold",)).cache()
    names = [n for n, (family, _) in FAMILY_DEFAULTS.items() if family != "huber"]
    for name in names:
        family, setting = FAMILY_DEFAULTS[name]
        got = next(r for r in search.scores(family, [setting], 3)[0] if r.fold == 0)
        outside = train.where("fold <> 0")
        want = metrics_row(family_defaults(outside.count())[name].fit(outside).transform(train.where("fold = 0")))
        assert got.rmse == pytest.approx(want["rmse"], **({"rel": 1e-4} if family == "linear" else {"rel": 0.1})), name


def test_searches_find_the_planted_signal(planted):
    search = Search(planted, "id", FEATURES, "label", "test")
    for family, grid in (("forest", [ForestParams(num_trees=30, max_features=2)]), ("boosted", [BoostedParams(max_depth=3, num_rounds=30)]), ("huber", [HuberParams()])):
        means, best = search.best(family, grid, 3)
        fitted = search.fit(family, grid[best])
        assert means[0] > 0.4 and fitted.errors["n"] == planted.where("test").count() and max(fitted.importances, key=fitted.importances.get) == "wishlist"


def test_grids_hold_every_combination():
    assert [len({*g}) for g in (FOREST_GRID, BOOSTED_GRID, HUBER_GRID)] == [32, 54, 54]


def test_fortnightly_search_is_scored_by_absolute_error(spark, sf001):
    grid = [BoostedParams(max_depth=3, learning_rate=r, num_rounds=n, feature_fraction=0.7) for r in (0.05, 0.1) for n in (5, 20)]
    rows = learning.fortnightly_boosted_grid_search(spark, sf001, grid=grid, k=3).collect()
    assert len(rows) == 4 and [r.is_best for r in rows] == [r.mean_mae == min(x.mean_mae for x in rows) for r in rows] and min(r.mean_mae for r in rows) >= 0
    report = spark.read.parquet(spark.conf.get("spark.shoprank.outputDir") + "/fortnightly_boosted_grid_search_report").collect()
    assert {r.feature for r in report} == {*learning.WINDOW_FEATURES} and all((r.gain is None) == (r.splits == 0) for r in report)


def test_boosted_trees_grow_over_the_features_they_draw(monkeypatch):
    bins = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    labels, ones = np.tile(bins @ [3.0, 2.0, 1.0] + (bins[:, 0] > 4) * 7, (2, 1)), np.ones((2, len(bins)))
    weights, seeds, grown = trees.Weights(ones, ones, labels), np.full(2, 5, np.uint64), []
    rules = trees.Rules(*(np.full(2, x) for x in (4, 1, 1, 2)))
    plain = np.repeat(labels.mean(axis=1, keepdims=True), len(bins), axis=1)
    for done in range(1, 13):
        plain += 0.3 * trees.grow(bins, weights._replace(total=labels - plain), rules, trees.mixed(seeds, done), draw_for_tree=True).predicted

    grow = trees.grow
    monkeypatch.setattr(trees, "grow", lambda b, *args, **more: grown.append(len(b)) or grow(b, *args, **more))
    found = next(trees.boost(bins, weights, rules, seeds, 0.3, [12]))
    assert np.allclose(found.predicted, plain) and grown == [8] * 12


def test_sums_of_a_huber_step_are_those_of_plain_loops(spark):
    rng = np.random.default_rng(3)
    table = [(k % 4 - 1, *map(float, rng.random(3))) for k in range(400)]
    rows = spark.createDataFrame(table, "fold int, a double, b double, label double")
    lines = {((0.1, 1.2), f): np.array([0.1 * f, 0.5, 0.2, 0.2]) for f in (HOLD_OUT, 0, 1, 2)}
    found = huber_search._sums(rows, ["a", "b"], lines, [0, 1, 2], None)
    for (setting, left_out), line in lines.items():
        x = np.array([[1.0, *r[1:]] for r in table if r[0] not in (HOLD_OUT, left_out)])
        errors = x[:, 3] - x[:, :3] @ line[:3]
        far, sums = np.abs(errors) > 1.2 * line[3], found[setting, left_out]
        assert (sums.rows, sums.beyond) == (len(x), far.sum()) and 0 < far.sum() < len(x)
        assert np.allclose([sums.within_squares, sums.beyond_errors], [(errors[~far] ** 2).sum(), np.abs(errors[far]).sum()])
        assert np.allclose(sums.signs, np.sign(errors[far]) @ x[far, :3]) and np.allclose(sums.products, x[~far].T @ x[~far])
