"""Weights, model choice, hashed splits and folds, and model properties on a planted
relation (features and noise derived by hashing the key; made up for the test)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprank.operators.models import (
    BoostedParams, ForestParams, HuberParams, assemble, assign_folds, assign_split, boosted, fit, forest, huber,
    ridge_normal_equations, tree_importances,
)
from shoprank.operators.scoring import adaptive_weights, fixed_weights, normalize_importances
from shoprank.operators.tuning import (
    BOOSTED_GRID, FOREST_GRID, HUBER_GRID, FoldedTable, choose_model, huber_random_grid,
)

FEATURES = ["clicks", "wishlist", "cart"]


def test_adaptive_weights_both_sides():
    w = adaptive_weights({"clicks": 0.2, "wishlist": 0.5, "cart": 0.3})
    assert [round(x, 6) for x in (w.purchases, w.clicks, w.wishlist, w.cart)] == [0.65, 0.07, 0.175, 0.105]
    w = adaptive_weights({"clicks": 0.1, "wishlist": 0.6, "cart": 0.3})
    assert [round(x, 6) for x in (w.purchases, w.clicks, w.wishlist, w.cart)] == [0.45, 0.055, 0.33, 0.165]
    assert math.isclose(fixed_weights({"clicks": 0.2, "wishlist": 0.5, "cart": 0.3}, 0.35).total, 1.0)


def test_normalized_importances_keep_sign_and_reject_zero_total():
    imp = normalize_importances({"clicks": -1.0, "wishlist": 3.0, "cart": 0.0})
    assert imp == {"clicks": -0.5, "wishlist": 1.5, "cart": 0.0}
    with pytest.raises(ValueError):
        normalize_importances({"clicks": 1.0, "wishlist": -1.0, "cart": 0.0})


def test_model_choice_rules():
    metrics = {"forest": {"r2": -0.9, "mae": 0.3}, "boosted": {"r2": 0.6, "mae": 0.2}, "huber": {"r2": 0.8, "mae": 0.1}}
    assert choose_model(metrics) == "forest"
    assert choose_model(metrics, rule="r2") == "huber"
    assert choose_model(metrics, rule="mae") == "huber"
    assert choose_model({f: {"r2": 0.5, "mae": 0.1} for f in metrics}) == "forest"


def test_grids_have_listed_sizes():
    assert (len(FOREST_GRID), len(BOOSTED_GRID), len(HUBER_GRID)) == (32, 54, 54)
    assert huber_random_grid() == huber_random_grid() and len(set(huber_random_grid())) == 10


@pytest.fixture(scope="module")
def planted(spark):
    keys = spark.range(500).withColumnRenamed("id", "product_id")

    def u(tag):
        digest = F.md5(F.concat(F.lit(tag), F.col("product_id").cast("string")))
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0

    df = keys.select("product_id", u("c").alias("clicks"), u("w").alias("wishlist"), u("a").alias("cart"), u("n").alias("noise"))
    return df.withColumn("label", 0.1 * F.col("clicks") + 0.6 * F.col("wishlist") + 0.3 * F.col("cart") + 0.02 * (F.col("noise") - 0.5)).cache()


def test_split_is_seeded_and_near_share(spark, planted):
    a = assign_split(planted, "product_id").select("product_id", "split")
    b = assign_split(planted.repartition(7), "product_id").select("product_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("split") == "test").count() / 500
    assert abs(share - 0.3) <= 3 * math.sqrt(0.21 / 500)


def test_folds_are_balanced_and_repeat_independently(spark, planted):
    folds = assign_folds(planted, "product_id", 10, repeats=2)
    sizes = folds.where("repeat = 1").groupBy("fold").count().collect()
    assert all(abs(r["count"] - 50) <= 3 * math.sqrt(50) + 1 for r in sizes) and len(sizes) == 10
    assert folds.groupBy("product_id", "repeat").count().where("count > 1").count() == 0
    same = folds.groupBy("product_id").agg(F.count_distinct("fold").alias("d")).where("d = 1").count()
    assert same < 150


def test_trees_rank_planted_signals(spark, planted):
    data = assemble(planted, FEATURES, "label")
    for model in (fit(forest(ForestParams(num_trees=20, max_depth=6)), data), fit(boosted(BoostedParams(num_rounds=10, max_depth=3)), data)):
        imp = tree_importances(model, FEATURES)
        assert math.isclose(sum(imp.values()), 1.0, abs_tol=1e-9)
        assert max(imp, key=imp.get) == "wishlist" and min(imp, key=imp.get) == "clicks"


def test_ridge_matches_closed_form(spark, planted):
    pdf = planted.toPandas()
    x, y, alpha = pdf[FEATURES].to_numpy(), pdf["label"].to_numpy(), 1.0
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(3), xc.T @ yc)
    intercept, got = ridge_normal_equations(planted, FEATURES, "label", alpha)
    assert np.allclose([got[f] for f in FEATURES], w, atol=1e-9)
    assert math.isclose(intercept, y.mean() - x.mean(axis=0) @ w, abs_tol=1e-9)
    # The fit minimises the stated objective: nudging any coefficient raises it.
    def loss(b, ws):
        return float(((y - b - x @ ws) ** 2).sum() + alpha * (ws ** 2).sum())
    base = loss(intercept, w)
    for i in range(3):
        for step in (1e-4, -1e-4):
            nudged = w.copy()
            nudged[i] += step
            assert loss(intercept, nudged) > base


def test_each_fold_trains_on_the_other_folds(spark, planted):
    data = assemble(planted, FEATURES, "label", keep=("product_id",)).cache()
    folds = planted.select("product_id", F.lit(1).alias("repeat"), F.when(F.col("product_id") % 4 == 0, 0).otherwise(2).alias("fold"))
    table, sizes = FoldedTable(data, folds, "product_id"), []
    inside = planted.where("product_id % 4 = 0").count()
    train, test = table.split(0)
    assert (table.train_size(0), table.train_size(2)) == (planted.count() - inside, inside) == (train.count(), table.split(2)[0].count())
    assert test.count() == inside and table.train_size(1) == 0

    def make(n):
        sizes.append(n)
        return huber(HuberParams(), n)

    assert table.score(make, 1) is None and table.score(make, 0)["n"] == inside and sizes == [planted.count() - inside]
