"""Jobs that learn signal importances with MLlib, and the scores built from them.

Product jobs learn on the all-time product training table (scaled clicks, wishlist-to-cart
moves and cart adds; label: scaled order lines) split 70/30 by a seeded hash of the product.
Window and recency jobs fit one untuned boosted-tree model on their brand table and weight
the score by the model's split counts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators.huber_search import fit_huber, line_errors
from shoprank.operators.models import (
    BoostedParams, ForestParams, HuberParams, assemble, assign_folds, assign_split, boosted, compact,
    fit, fold_of, forest, huber, linear_coefficients, regression_metrics, ridge_normal_equations, run_parallel,
    split_importances,
    tree_importances,
)
from shoprank.operators.scaling import drop_incomplete, min_max_scale
from shoprank.operators.scoring import (
    adaptive_weights, fixed_weights, normalize_importances, rescale_score,
)
from shoprank.operators import tuning
from shoprank.plans import all_time, recency, windowed
from shoprank.plans.defaults import AS_OF, DECAY_RATE, SEED, TEST_SHARE, W_PURCHASE, W_PURCHASE_BRAND, WINDOW_DAYS
from shoprank.plans.inputs import conformed_logs
from shoprank.plans.logs import quarantine_orders
from shoprank.session import output_path, reliable_checkpoint
from shoprank.sources.sinks import upsert_by_key, write_ranked_csv

log = logging.getLogger(__name__)

FEATURES = list(all_time.FEATURES)
LABEL = all_time.LABEL
WINDOW_FEATURES = ["clicks", "no_of_adds_to_wishlist", "no_of_adds_to_cart"]
WEIGHTED_FEATURES = ["weighted_clicks", "weighted_adds_to_wishlist", "weighted_adds_to_cart"]
IMPORTANCE_NAMES = ("clicks", "wishlist", "cart")


# ---- the product training table, split and folds ----------------------------------------

def _product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table from checkpointed signals, as scaling reads them twice."""
    signals = reliable_checkpoint(spark, all_time.signals_of(conformed_logs(spark, tables_dir), "product_id"))
    return all_time.training_table(signals, "product_id")


def product_train_test_split(spark: SparkSession, tables_dir: str, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    return assign_split(_product_table(spark, tables_dir), "product_id", test_share, seed).select("product_id", "split")


def product_fold_assignment(spark: SparkSession, tables_dir: str, k: int = 15, repeats: int = 1, seed: int = SEED) -> DataFrame:
    split = assign_split(_product_table(spark, tables_dir), "product_id", TEST_SHARE, seed)
    return assign_folds(split.where(F.col("split") == "train"), "product_id", k, repeats, seed)


def _product_search(spark: SparkSession, tables_dir: str, seed: int = SEED, table: DataFrame | None = None) -> tuning.Search:
    """The product training table, of which the test side of the split is held out."""
    rows = assign_split(_product_table(spark, tables_dir) if table is None else table, "product_id", TEST_SHARE, seed)
    return tuning.Search(rows.withColumn("held_out", F.col("split") == "test"), "product_id", FEATURES, LABEL, "held_out", seed)


def _search_frame(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


FOREST_SCHEMA = "num_trees int, max_depth int, max_features int, min_rows_per_leaf int, min_rows_to_split int, mean_r2 double, is_best boolean"
BOOSTED_SCHEMA = "max_depth int, learning_rate double, num_rounds int, feature_fraction double, mean_r2 double, is_best boolean"
HUBER_SCHEMA = "alpha double, epsilon double, max_iter int, tol double, mean_r2 double, is_best boolean"
FOREST_COLS = ("num_trees", "max_depth", "max_features", "min_rows_per_leaf", "min_rows_to_split")
BOOSTED_COLS = ("max_depth", "learning_rate", "num_rounds", "feature_fraction")
HUBER_COLS = ("alpha", "epsilon", "max_iter", "tol")


def _grid_search(spark, tables_dir, family, grid, k, cols, schema, refit: bool = True):
    search = _product_search(spark, tables_dir)
    means, best = search.best(family, grid, k)
    if refit:
        log.info("refitted best %s %s: %s", family, grid[best], search.fit(family, grid[best]))
    return _search_frame(spark, tuning.search_rows(grid, means, best, cols), schema)


def forest_grid_search(spark: SparkSession, tables_dir: str, grid: Sequence[ForestParams] = tuning.FOREST_GRID,
                       k: int = tuning.FOREST_FOLDS) -> DataFrame:
    return _grid_search(spark, tables_dir, "forest", list(grid), k, FOREST_COLS, FOREST_SCHEMA)


def boosted_grid_search(spark: SparkSession, tables_dir: str, grid: Sequence[BoostedParams] = tuning.BOOSTED_GRID,
                        k: int = tuning.BOOSTED_FOLDS) -> DataFrame:
    return _grid_search(spark, tables_dir, "boosted", list(grid), k, BOOSTED_COLS, BOOSTED_SCHEMA)


def huber_grid_search(spark: SparkSession, tables_dir: str, grid: Sequence[HuberParams] = tuning.HUBER_GRID,
                      k: int = tuning.HUBER_FOLDS) -> DataFrame:
    return _grid_search(spark, tables_dir, "huber", list(grid), k, HUBER_COLS, HUBER_SCHEMA)


def huber_random_search(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = SEED, k: int = tuning.HUBER_FOLDS) -> DataFrame:
    drawn = sorted(tuning.huber_random_grid(n, seed), key=lambda p: (p.alpha, p.epsilon, p.max_iter, p.tol))
    return _grid_search(spark, tables_dir, "huber", drawn, k, HUBER_COLS, HUBER_SCHEMA, refit=False)


# ---- tuned models and their importances ---------------------------------------------------

def tuned_model(search: tuning.Search, family: str, tuning_plan=tuning.FULL_TUNING) -> tuning.Fitted:
    """Tune ``family`` by ``tuning_plan`` and refit the best combination on all training rows."""
    grid, k = tuning_plan[family]
    return search.fit(family, grid[search.best(family, grid, k)[1]])


def _importance_rows(imp: dict[str, float]) -> list[tuple[str, float, int]]:
    order = sorted(imp, key=lambda f: (-imp[f], f))
    return [(f, imp[f], order.index(f) + 1) for f in FEATURES]


def forest_feature_importances(spark: SparkSession, tables_dir: str, tuning_plan=tuning.FULL_TUNING) -> DataFrame:
    """Tuned as in ``forest_grid_search``, then refitted on the training rows."""
    model = tuned_model(_product_search(spark, tables_dir), "forest", tuning_plan)
    rows = [(*row, model.errors["r2"]) for row in _importance_rows(model.importances)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, test_r2 double")


def boosted_feature_importances(spark: SparkSession, tables_dir: str, tuning_plan=tuning.FULL_TUNING) -> DataFrame:
    """Tuned as in ``boosted_grid_search``, then refitted on the training rows."""
    model = tuned_model(_product_search(spark, tables_dir), "boosted", tuning_plan)
    rows = [(*row, model.errors["r2"], model.errors["mae"]) for row in _importance_rows(model.importances)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, test_r2 double, test_mae double")


def huber_feature_weights(spark: SparkSession, tables_dir: str, tuning_plan=tuning.FULL_TUNING) -> DataFrame:
    """Tuned as in ``huber_grid_search``, then refitted on the training rows."""
    model = tuned_model(_product_search(spark, tables_dir), "huber", tuning_plan)
    total = sum(model.importances.values())
    if total == 0:
        raise ValueError("Huber coefficients sum to zero; no weights can be derived")
    rows = [(f, slope, slope / total, model.errors["r2"]) for f, slope in model.importances.items()]
    return spark.createDataFrame(rows, "feature string, coefficient double, weight double, test_r2 double")


def ridge_coefficients(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Exact L2-penalised least squares on every training-table row."""
    intercept, coef = ridge_normal_equations(_product_table(spark, tables_dir), FEATURES, LABEL, alpha)
    rows = [("intercept", intercept)] + list(coef.items())
    return spark.createDataFrame(rows, "term string, coefficient double")


def repeated_kfold_scores(spark: SparkSession, tables_dir: str, k: int = 10, repeats: int = 10, seed: int = SEED) -> DataFrame:
    train = assign_split(_product_table(spark, tables_dir), "product_id", TEST_SHARE, seed).where(F.col("split") == "train")
    repeated = train.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    fold = (F.col("repeat") - 1) * k + fold_of("product_id", k, F.col("repeat"), seed)
    rows = reliable_checkpoint(spark, repeated.select(*FEATURES, F.col(LABEL).cast("double").alias("label"), fold.alias("fold")))
    lines = fit_huber(rows, FEATURES, [HuberParams()], range(k * repeats), in_repeat=k)
    found = {r["fold"]: r["r2"] for r in regression_metrics(line_errors(rows, FEATURES, lines), ["fold"]).collect()} if lines else {}
    keys = [(r, f) for r in range(1, repeats + 1) for f in range(k)]
    scores = [found.get((r - 1) * k + f) for r, f in keys]
    vals = [s for s in scores if s is not None]
    mean = sum(vals) / len(vals) if vals else None
    mean_abs = sum(abs(v) for v in vals) / len(vals) if vals else None
    rows = [(r, f, s, mean, mean_abs) for (r, f), s in zip(keys, scores)]
    return spark.createDataFrame(rows, "repeat int, fold int, r2 double, mean_r2 double, mean_abs_r2 double")


def regressor_leaderboard(spark: SparkSession, tables_dir: str, k: int = 15, seed: int = SEED) -> DataFrame:
    """Every family with default settings, cross-validated on all training-table rows."""
    table, scores = reliable_checkpoint(spark, _product_table(spark, tables_dir)), {}
    search = None if table.isEmpty() else tuning.Search(table, "product_id", FEATURES, LABEL, seed=seed)
    for family in {f: None for f, _ in tuning.FAMILY_DEFAULTS.values()} if search else ():
        names = [name for name, (f, _) in tuning.FAMILY_DEFAULTS.items() if f == family]
        found = search.scores(family, [tuning.FAMILY_DEFAULTS[name][1] for name in names], k)
        scores |= {name: found[i] for i, name in enumerate(names)}
    rows = [(name, *(tuning.mean_score(scores.get(name, ()), m) for m in ("r2", "mae", "rmse"))) for name in tuning.FAMILY_DEFAULTS]
    ranked = sorted(rows, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))
    out = [(r[0], r[1], r[2], r[3], ranked.index(r) + 1) for r in rows]
    return spark.createDataFrame(out, "model string, mean_r2 double, mean_mae double, mean_rmse double, rank int")


def holdout_model_comparison(spark: SparkSession, tables_dir: str, tuning_plan=tuning.FULL_TUNING, rule: str = "default") -> DataFrame:
    """The best model of each family on the hold-out rows, and which one the scores take their weights from."""
    search = _product_search(spark, tables_dir)
    metrics = {family: tuned_model(search, family, tuning_plan).errors for family in tuning.FAMILY_ORDER}
    return _comparison_frame(spark, metrics, tuning.choose_model(metrics, rule), rule)


def _comparison_frame(spark, metrics: dict, chosen: str, rule: str) -> DataFrame:
    rows = [
        (f, metrics[f]["r2"], metrics[f]["mae"], metrics[f]["rmse"], tuning.selection_score(f, metrics[f]["r2"], rule), f == chosen)
        for f in tuning.FAMILY_ORDER
    ]
    return spark.createDataFrame(
        rows, "model string, test_r2 double, test_mae double, test_rmse double, selection_score double, chosen boolean")


def importances_of(family: str, model) -> dict[str, float]:
    """Importances by signal: tree importances, or Huber coefficients over their signed sum."""
    return _by_signal(family, linear_coefficients(model, FEATURES) if family == "huber" else tree_importances(model, FEATURES))


def _by_signal(family: str, importances: dict[str, float]) -> dict[str, float]:
    named = dict(zip(IMPORTANCE_NAMES, (importances[f] for f in FEATURES)))
    return normalize_importances(named) if family == "huber" else named


def _report_weights(spark: SparkSession, job: str, importances: dict[str, float], weights) -> None:
    """Write the importances and weights behind the scores of ``job`` as the table ``<job>_report``."""
    rows = [(signal, importances.get(signal), weight) for signal, weight in weights.as_dict().items()]
    report = spark.createDataFrame(rows, "signal string, importance double, weight double")
    report.coalesce(1).write.mode("overwrite").parquet(output_path(spark, f"{job}_report"))


# ---- the main job -----------------------------------------------------------------------

def all_time_product_popularity(spark: SparkSession, tables_dir: str, out: str | None = None, table: str | None = None,
                                tuning_plan=tuning.FULL_TUNING, rule: str = "default") -> DataFrame:
    """Raw logs to learned weights to a ranked all-time product popularity file and a keyed
    serving table; every output is rebuilt from the logs, so a rerun after a stop is safe."""
    logs = conformed_logs(spark, tables_dir)
    quarantine_orders(spark, logs.orders, output_path(spark, "rejected_order_payloads"))
    signals = reliable_checkpoint(spark, all_time.signals_of(logs, "product_id"))
    search = _product_search(spark, tables_dir, table=all_time.training_table(signals, "product_id"))
    models = {family: tuned_model(search, family, tuning_plan) for family in tuning.FAMILY_ORDER}
    metrics = {family: m.errors for family, m in models.items()}
    chosen = tuning.choose_model(metrics, rule)
    weights = adaptive_weights(_by_signal(chosen, models[chosen].importances))
    for family in tuning.FAMILY_ORDER:
        log.info("hold-out %s: R2=%s MAE=%s", family, metrics[family]["r2"], metrics[family]["mae"])
    log.info("chosen model %s; weights %s", chosen, weights.as_dict())
    report = _comparison_frame(spark, metrics, chosen, rule).withColumns(
        {f"w_{name}": F.lit(float(value)) for name, value in weights.as_dict().items()})
    report.write.mode("overwrite").parquet(output_path(spark, "all_time_product_popularity_report"))
    scores = reliable_checkpoint(spark, all_time._scores(signals, "product_id", weights))
    write_ranked_csv(scores, out or output_path(spark, "all_time_product_popularity"), "popularity_score", "product_id")
    upsert_by_key(spark, all_time.serving_table(scores, signals, "product_id"),
                  table or output_path(spark, "product_serving_table"), "product_id")
    return scores


def all_time_brand_popularity(spark: SparkSession, tables_dir: str, model: str = "forest") -> DataFrame:
    """All-time brand score with importances from one regressor fitted on the brand training
    table (default settings) and purchase weight 0.5; boosted and Huber scores are rescaled."""
    signals = reliable_checkpoint(spark, all_time.signals_of(conformed_logs(spark, tables_dir), "brand"))
    data = compact(assemble(all_time.training_table(signals, "brand"), FEATURES, LABEL))
    n = data.count()
    estimator = {"forest": forest(ForestParams()), "boosted": boosted(BoostedParams()), "huber": huber(HuberParams(), n)}[model]
    imp = importances_of(model, fit(estimator, data))
    weights = fixed_weights(imp, W_PURCHASE_BRAND)
    _report_weights(spark, "all_time_brand_popularity", imp, weights)
    scores = all_time._scores(signals, "brand", weights)
    return rescale_score(scores) if model in ("boosted", "huber") else scores


# ---- window and recency modes -------------------------------------------------------------

def _brand_model_table(signals: DataFrame, features: Sequence[str], label: str, seed: int = SEED):
    cols = [*features, label]
    table = drop_incomplete(min_max_scale(signals.select("brand", *cols), cols), cols)
    return compact(assemble(assign_split(table, "brand", TEST_SHARE, seed), features, label, keep=("brand", "split")))


def _split_count_weights(spark, model, features) -> tuple[dict[str, float], DataFrame]:
    per_feature = split_importances(spark, model, features).cache()
    rows = {r["feature"]: r for r in per_feature.collect()}
    total = sum(r["splits"] for r in rows.values())
    if total == 0:
        raise ValueError("the boosted model made no splits; split-count importances are undefined")
    imp = dict(zip(IMPORTANCE_NAMES, (rows[f]["splits"] / total for f in features)))
    return imp, per_feature


def _fit_brand_boosted(data: DataFrame):
    train = data.where(F.col("split") == "train")
    return fit(boosted(BoostedParams()), train)


def _scored_by_splits(spark, job, signals, features, label, score_fn):
    data = _brand_model_table(signals, features, label)
    model = _fit_brand_boosted(data)
    imp, _ = _split_count_weights(spark, model, features)
    weights = fixed_weights(imp, W_PURCHASE)
    _report_weights(spark, job, imp, weights)
    return score_fn(signals, weights)


def fortnightly_brand_popularity(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    signals = reliable_checkpoint(spark, windowed.brand_signals_14_days(spark, tables_dir, as_of, days))
    return _scored_by_splits(spark, "fortnightly_brand_popularity", signals, WINDOW_FEATURES, LABEL, lambda s, w: windowed.window_scores(s, "brand", w))


def monthly_brand_popularity(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, months: int = 1) -> DataFrame:
    signals = reliable_checkpoint(spark, windowed.brand_signals_1_month(spark, tables_dir, as_of, months))
    return _scored_by_splits(spark, "monthly_brand_popularity", signals, WINDOW_FEATURES, LABEL, lambda s, w: windowed.window_scores(s, "brand", w))


def recency_brand_popularity(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    signals = reliable_checkpoint(spark, recency.brand_weighted_signals(spark, tables_dir, as_of, rate))
    return _scored_by_splits(spark, "recency_brand_popularity", signals, WEIGHTED_FEATURES, "weighted_unique_purchases",
                             lambda s, w: recency.weighted_scores(s, "brand", w))


def _fortnight_table(spark, tables_dir, as_of):
    signals = reliable_checkpoint(spark, windowed.brand_signals_14_days(spark, tables_dir, as_of))
    return _brand_model_table(signals, WINDOW_FEATURES, LABEL)


def fortnightly_boosted_grid_search(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, grid: Sequence[BoostedParams] = tuning.BOOSTED_GRID,
                                    k: int = 5) -> DataFrame:
    """Boosted trees of the 14-day brand table, tuned by mean absolute error on all of its rows.

    The table ``fortnightly_boosted_grid_search_report`` tells of the best combination, fitted on all rows: the mean gain
    of a split on each feature, and the mean absolute error on the test side of the split.
    """
    signals = reliable_checkpoint(spark, windowed.brand_signals_14_days(spark, tables_dir, as_of))
    columns = [*WINDOW_FEATURES, LABEL]
    search = tuning.Search(drop_incomplete(min_max_scale(signals.select("brand", *columns), columns), columns), "brand", WINDOW_FEATURES, LABEL)
    means = search.means("boosted", grid, k, "mae")
    best = tuning.best_index([None if m is None else -m for m in means])
    model = search.fit("boosted", grid[best], test=assign_split(search.rows, "key", TEST_SHARE, SEED).where(F.col("split") == "test"))
    report = spark.createDataFrame([(f, model.splits[f], gain, model.errors["mae"]) for f, gain in model.gains.items()],
                                   "feature string, splits long, gain double, test_mae double")
    report.coalesce(1).write.mode("overwrite").parquet(output_path(spark, "fortnightly_boosted_grid_search_report"))
    return _search_frame(spark, tuning.search_rows(grid, means, best, BOOSTED_COLS), BOOSTED_SCHEMA.replace("mean_r2", "mean_mae"))


def boosted_split_importances(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    model = _fit_brand_boosted(_fortnight_table(spark, tables_dir, as_of))
    return split_importances(spark, model, WINDOW_FEATURES)


def boosting_round_curve(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    data = _fortnight_table(spark, tables_dir, as_of)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = _fit_brand_boosted(data)
    rounds = model.getNumTrees

    def curve(side):
        return [None] * rounds if side.isEmpty() else [float(e) ** 0.5 for e in model.evaluateEachIteration(side, "squared")]

    tr, te = curve(train), curve(test)
    return spark.createDataFrame([(i + 1, tr[i], te[i]) for i in range(rounds)], "round int, train_rmse double, test_rmse double")


def boosted_kfold_rmse(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, k: int = 10, seed: int = SEED) -> DataFrame:
    data = _fortnight_table(spark, tables_dir, as_of).drop("split")
    table = tuning.FoldedTable(data, assign_folds(data, "brand", k, 1, seed), "brand")

    def task(f):
        return lambda: (table.score(lambda n: boosted(BoostedParams()), f) or tuning.NO_SCORE)["rmse"]

    scores = run_parallel([task(f) for f in range(k)])
    vals = [s for s in scores if s is not None]
    mean = sum(vals) / len(vals) if vals else None
    return spark.createDataFrame([(f, s, mean) for f, s in enumerate(scores)], "fold int, rmse double, mean_rmse double")


# ---- smaller grids -------------------------------------------------------------------------

def forest_small_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forests of 100 trees over the other settings of the grid, in 5 folds."""
    grid, folds = tuning.QUICK_TUNING["forest"]
    return forest_grid_search(spark, tables_dir, grid, folds)


def huber_small_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Huber regressions of one iteration limit and tolerance over the other settings, in 5 folds."""
    grid, folds = tuning.QUICK_TUNING["huber"]
    return huber_grid_search(spark, tables_dir, grid, folds)


def forest_small_grid_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the best forest of the smaller grid."""
    return forest_feature_importances(spark, tables_dir, tuning.QUICK_TUNING)


def boosted_small_grid_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the best boosted trees of the smaller grid."""
    return boosted_feature_importances(spark, tables_dir, tuning.QUICK_TUNING)


def small_grid_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out comparison of the families tuned over the smaller grids."""
    return holdout_model_comparison(spark, tables_dir, tuning.QUICK_TUNING)


def small_grid_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job with weights learned over the smaller grids, in files and tables of its own."""
    name = "small_grid_product_popularity"
    return all_time_product_popularity(spark, tables_dir, output_path(spark, name), output_path(spark, f"{name}_serving"), tuning.QUICK_TUNING)
