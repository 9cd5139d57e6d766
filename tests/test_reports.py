"""Reports that jobs write beside their results, and the plans of training tables."""

import pytest
from pyspark.sql import functions as F

from shoprank.operators.models import TRAINING_PARTITIONS, compact
from shoprank.plans import learning, logs
from shoprank.session import output_path


def test_number_of_rejected_orders_is_stored(spark, sf0001, tmp_path):
    rejected = logs.rejected_order_payloads(spark, sf0001, str(tmp_path / "rejected"))
    assert spark.read.parquet(str(tmp_path / "rejected_count")).first()[0] == rejected.count()


def test_reported_weights_reproduce_the_brand_scores(spark, sf001):
    scores = learning.all_time_brand_popularity(spark, sf001)
    report = {r["signal"]: r for r in spark.read.parquet(output_path(spark, "all_time_brand_popularity_report")).collect()}
    assert report["purchases"]["weight"] == 0.5 and report["purchases"]["importance"] is None
    assert report["clicks"]["weight"] == pytest.approx(report["clicks"]["importance"] * 0.5)
    columns = {"purchases": "no_of_purchases", "clicks": "clicks", "wishlist": "adds_to_cart_from_wishlist", "cart": "no_of_adds_to_cart"}
    total = sum(r["weight"] for r in report.values())
    again = sum(F.col(c) * report[s]["weight"] for s, c in columns.items()) / total
    assert scores.where(F.abs(again - F.col("popularity_score")) > 1e-9).isEmpty() and not scores.isEmpty()


def test_training_rows_are_not_aggregated_in_few_tasks(spark):
    table = compact(spark.range(1000).groupBy((F.col("id") % 50).alias("k")).count())
    assert table.rdd.getNumPartitions() == TRAINING_PARTITIONS
    assert "Aggregate" not in table._jdf.queryExecution().executedPlan().toString()
    assert table.count() == 50


def test_order_lines_are_not_shuffled_to_fill_categories(spark, sf0001, tmp_path):
    from shoprank.operators.orders import backfill_category, order_lines
    from shoprank.plans.inputs import conformed_logs

    logs.completed_order_lines(spark, sf0001, str(tmp_path / "lines"), str(tmp_path / "rejected"))
    lookup = spark.read.parquet(str(tmp_path / "lines_categories"))
    plan = backfill_category(order_lines(conformed_logs(spark, sf0001).orders, None), lookup)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
