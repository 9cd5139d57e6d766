"""Sinks (ranked CSV, serving text, keyed upsert) and streaming restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shoprank.plans import all_time
from shoprank.sources.sinks import read_keyed_table, read_ranked_csv, serving_rows, upsert_by_key, write_ranked_csv
from shoprank.streaming import jobs


def test_ranked_csv_round_trip_and_order(spark):
    df = spark.createDataFrame([(1, 0.5), (2, None), (3, 0.9), (4, 0.5)], "product_id bigint, popularity_score double")
    path = tempfile.mkdtemp(prefix="ranked-") + "/out"
    write_ranked_csv(df, path, "popularity_score", "product_id")
    write_ranked_csv(df, path, "popularity_score", "product_id")
    back = read_ranked_csv(spark, path, df.schema).collect()
    assert [r.product_id for r in back] == [3, 1, 4, 2]


def test_serving_text_has_six_places(spark):
    df = spark.createDataFrame([(7, 0.5775, 1.0, 1e-7, None)], "product_id bigint, a double, b double, c double, d double")
    r = serving_rows(df, "product_id", ["a", "b", "c", "d"]).first()
    assert (r.product_id, r.a, r.b, r.c, r.d) == ("7", "0.577500", "1.000000", "0.000000", None)


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    table = tempfile.mkdtemp(prefix="keyed-") + "/t"
    old = spark.createDataFrame([("a", 1), ("b", 2)], "brand string, v int")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "brand string, v int")
    upsert_by_key(spark, old, table, "brand")
    once = sorted(upsert_by_key(spark, new, table, "brand").collect())
    twice = sorted(upsert_by_key(spark, new, table, "brand").collect())
    assert once == twice == [("a", 1), ("b", 20), ("c", 30)]
    assert sorted(read_keyed_table(spark, table).collect()) == once


def _landing(spark, tables_dir):
    """A landing folder with each log split into three files by arrival time."""
    landing = tempfile.mkdtemp(prefix="landing-")
    for kind in ("product_viewed", "order_completed", "adds_to_cart", "wishlist_to_cart"):
        df = spark.read.parquet(f"{tables_dir}/{kind}.parquet")
        order = "received_at" if "received_at" in df.columns else "f0_"
        parts = df.withColumn("_p", F.ntile(3).over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order)))
        for i in (1, 2, 3):
            parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{landing}/tmp{i}-{kind}")
            src = [p for p in __import__("os").listdir(f"{landing}/tmp{i}-{kind}") if p.endswith(".parquet")][0]
            __import__("os").rename(f"{landing}/tmp{i}-{kind}/{src}", f"{landing}/{kind}-{i}.parquet")
    return landing


def test_product_signal_stream_survives_restart(spark, sf0001):
    landing = _landing(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = f"{work}/totals", f"{work}/ckpt"
    first = jobs.start_product_signals(spark, landing, table, ckpt, max_files_per_trigger=1)
    first.processAllAvailable()
    first.stop()
    second = jobs.start_product_signals(spark, landing, table, ckpt, max_files_per_trigger=2)
    second.awaitTermination()
    got = sorted(map(tuple, jobs.current_signals(read_keyed_table(spark, table)).collect()))
    want = sorted(map(tuple, all_time.signals_of(all_time.conformed_logs(spark, sf0001), "product_id").collect()))
    assert got == want


def test_daily_view_stream_counts_late_rows(spark, sf0001):
    landing = _landing(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = f"{work}/views", f"{work}/ckpt"
    q = jobs.start_daily_brand_views(spark, landing, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(map(tuple, read_keyed_table(spark, table).select("brand", "event_date", "views").collect()))
    views = all_time.conformed_logs(spark, sf0001).views
    want = sorted(map(tuple, jobs.daily_brand_views(views).collect()))
    assert got == want


def test_streams_read_the_part_files_of_table_folders(spark, sf0001, tmp_path):
    from shoprank.streaming.jobs import log_stream

    views = spark.read.parquet(f"{sf0001}/product_viewed.parquet")
    views.repartition(3).write.parquet(str(tmp_path / "product_viewed.parquet"))
    stream = log_stream(spark, str(tmp_path), "product_viewed").writeStream.format("memory").queryName("streamed_views").trigger(availableNow=True).start()
    stream.awaitTermination()
    assert spark.table("streamed_views").count() == views.count()


@pytest.mark.parametrize("start, tables", [
    (jobs.start_daily_brand_views, ["views"]),
    (jobs.start_product_signals, ["totals"]),
    (jobs.start_order_lines, ["lines", "rejected"]),
])
def test_small_files_share_a_batch(spark, sf0001, tmp_path, start, tables):
    query = start(spark, _landing(spark, sf0001), *[str(tmp_path / t) for t in tables], str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 1
