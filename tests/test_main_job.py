"""The main job end to end on a tiny tuning plan: tuning, hold-out choice, weights, the ranked
file, the report and the serving table."""

import math
import os
import tempfile

from shoprank.operators.models import BoostedParams, ForestParams, HuberParams
from shoprank.operators.scoring import adaptive_weights
from shoprank.operators.tuning import FAMILY_ORDER, selection_score
from shoprank.plans import all_time, learning
from shoprank.sources.sinks import read_keyed_table, read_ranked_csv

TINY = {
    "forest": ([ForestParams(num_trees=10, max_depth=5, max_features=2)], 2),
    "boosted": ([BoostedParams(max_depth=3, learning_rate=0.1, num_rounds=5)], 2),
    "huber": ([HuberParams()], 2),
}


def test_main_job_ranks_every_product_and_serves_it(spark, sf001):
    out_dir = tempfile.mkdtemp(prefix="main-job-")
    out, table = os.path.join(out_dir, "ranked"), os.path.join(out_dir, "serving")
    scores = learning.all_time_product_popularity(spark, sf001, out=out, table=table, tuning_plan=TINY)
    signals = all_time.product_signals(spark, sf001)
    assert scores.count() == signals.count() > 0
    assert scores.select("product_id").distinct().count() == scores.count()

    ranked = read_ranked_csv(spark, out, scores.schema).collect()
    assert len(ranked) == scores.count()
    values = [r["popularity_score"] for r in ranked]
    assert values == sorted(values, reverse=True)

    served = read_keyed_table(spark, table)
    assert served.count() == scores.count()
    assert dict(served.dtypes)["product_id"] == "string"

    report = spark.read.parquet(os.path.join(spark.conf.get("spark.shoprank.outputDir"), "all_time_product_popularity_report"))
    rows = {r["model"]: r for r in report.collect()}
    assert set(rows) == set(FAMILY_ORDER)
    assert sum(r["chosen"] for r in rows.values()) == 1
    w = next(iter(rows.values()))
    assert math.isclose(w["w_purchases"] + w["w_clicks"] + w["w_wishlist"] + w["w_cart"], 1.0, abs_tol=1e-9)
    assert len({(r["w_purchases"], r["w_clicks"], r["w_wishlist"], r["w_cart"]) for r in rows.values()}) == 1


def test_holdout_choice_follows_the_scores(spark, sf001):
    rows = {r["model"]: r for r in learning.holdout_model_comparison(spark, sf001, tuning_plan=TINY).collect()}
    assert set(rows) == set(FAMILY_ORDER)
    for family, r in rows.items():
        assert r["selection_score"] == selection_score(family, r["test_r2"])
    best = max(FAMILY_ORDER, key=lambda f: (rows[f]["selection_score"], -FAMILY_ORDER.index(f)))
    assert [f for f, r in rows.items() if r["chosen"]] == [best]


def test_adaptive_weights_sum_to_one_for_any_importances():
    for imp in ({"clicks": 0.1, "wishlist": 0.2, "cart": 0.7}, {"clicks": 0.5, "wishlist": 0.25, "cart": 0.25}):
        w = adaptive_weights(imp)
        assert math.isclose(w.total, 1.0, abs_tol=1e-12)
