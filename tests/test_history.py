"""Event history, brand spellings, daily scores, the backtest and the CSV import."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoprank.operators.brands import spelling_lookup
from shoprank.operators.events import DELIVERY_ORDER, first_deliveries
from shoprank.operators.ranks import average_ranks
from shoprank.plans import all_time, history, recency, windowed
from shoprank.plans.imports import import_csv_logs
from shoprank.plans.inputs import conformed_logs
from shoprank.sources.schemas import LOG_SCHEMAS

CUTOFF = "2025-04-17 00:00:00"


@pytest.fixture(scope="module")
def past(spark, sf001, tmp_path_factory):
    """The logs as they were at the cutoff."""
    folder = str(tmp_path_factory.mktemp("past"))
    for kind in LOG_SCHEMAS:
        df = spark.read.parquet(f"{sf001}/{kind}.parquet")
        if "received_at" in df.columns:
            df = df.where(F.col("received_at") < F.lit(f"{CUTOFF} UTC").cast("timestamp"))
        df.write.parquet(f"{folder}/{kind}.parquet")
    return folder


def test_earliest_delivery_stays_whole_in_any_order(spark):
    schema = ("log string, id string, received_at timestamp, event_time timestamp_ntz, product_id long, brand string, "
              "category string, price double, quantity double, products string")
    early, late, happened = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2024, 12, 31)
    rows = [
        ("views", "a", late, happened, 1, "x", "c", 1.0, None, None),
        ("views", "a", early, None, 2, "y", None, None, None, None),
        ("views", "a", early, happened, 3, None, "c", 2.0, None, None),
        ("views", "a", early, happened, 3, "é", "c", 2.0, None, None),
        ("views", "a", early, happened, 3, "z", None, 2.0, None, None),
        ("carts", "a", late, None, None, None, None, None, 1.0, None),
        ("views", "A", late, happened, 1, "x", "c", 1.0, None, None),
    ]
    want = {("views", "a"): rows[4][2:], ("carts", "a"): rows[5][2:], ("views", "A"): rows[6][2:]}
    for seed in range(3):
        mixed = random.Random(seed).sample(rows + rows[:3], len(rows) + 3)
        got = first_deliveries(spark.createDataFrame(mixed, schema)).select("log", "id", *DELIVERY_ORDER).collect()
        assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want


def test_history_holds_each_message_once(spark, sf001):
    got = history.deduplicated_event_history(spark, sf001)
    ids = {k: spark.read.parquet(f"{sf001}/{k}.parquet").select("id").distinct().count()
           for k in LOG_SCHEMAS if k != "wishlist_to_cart"}
    assert {r["log"]: r["count"] for r in got.groupBy("log").count().collect()} == ids


def test_spellings_differ_only_in_case_form_and_outer_blanks(spark):
    texts = ["Méomi"] * 2 + ["Méomi", "MÉOMI ", "Meomi", "Groß", "GROSS", "a b", "ab", "", " ", "\x1fa b"]
    got = {r["brand"]: tuple(r)[1:] for r in spelling_lookup(spark.createDataFrame([(t,) for t in [*texts, None]], "brand string")).collect()}
    assert got == {
        "Méomi": ("Méomi", 2, 3), "Méomi": ("Méomi", 1, 3), "MÉOMI ": ("Méomi", 1, 3), "Meomi": ("Meomi", 1, 1),
        "Groß": ("GROSS", 1, 2), "GROSS": ("GROSS", 1, 2), "a b": ("a b", 1, 1), "ab": ("ab", 1, 1),
        "": ("", 1, 2), " ": ("", 1, 2), "\x1fa b": ("\x1fa b", 1, 1),
    }


def test_daily_scores_equal_the_run_of_that_day(spark, sf001, past):
    found = history.daily_brand_popularity_history(spark, sf001).toPandas()
    day = dt.date.fromisoformat(CUTOFF[:10])
    got = found[found.as_of == day].set_index("brand")
    want = windowed.brand_popularity_14_days_fixed_weights(spark, past, CUTOFF).toPandas().set_index("brand").popularity_score
    assert len(want) and {*got.index} == {*want.index}
    assert (got.popularity_score - want).abs().max() < 1e-9
    assert all(got["rank"][b] == 1 + (want - s > 1e-9).sum() for b, s in want.items())
    before = found[found.as_of == day - dt.timedelta(days=1)].set_index("brand")["rank"]
    change = (before.reindex(got.index) - got["rank"]).astype(float)
    pd.testing.assert_series_equal(change, got.rank_change.astype(float), check_names=False)


def test_backtest_equals_scores_of_the_past_against_later_sales(spark, sf001, past):
    got = history.popularity_mode_backtest(spark, sf001).toPandas().set_index("mode")
    orders = conformed_logs(spark, sf001)
    later = orders.orders.where((F.col("received_at") >= F.lit(f"{CUTOFF} UTC").cast("timestamp")) & (F.col("received_at") < F.lit("2025-05-01 00:00:00 UTC").cast("timestamp")))
    units = history.order_lines(later, None).where("product_id is not null").groupBy("product_id").agg(F.sum("quantity").alias("u")).toPandas().set_index("product_id").u
    for mode, scores in {
        "14_days": windowed.product_popularity_14_days_fixed_weights(spark, past, CUTOFF),
        "1_month": windowed.product_popularity_1_month_fixed_weights(spark, past, CUTOFF),
        "recency": recency.product_popularity_recency_fixed_weights(spark, past, CUTOFF),
    }.items():
        score = scores.toPandas().set_index("product_id").popularity_score.round(9)
        sold = units.reindex(score.index).fillna(0)
        assert got.products[mode] == len(score)
        assert got.rank_correlation[mode] == pytest.approx(score.rank().corr(sold.rank()), abs=1e-9)
        assert got.captured_share[mode] == pytest.approx(sold.sum() / units.sum())


def test_backtest_without_sales_or_products_has_a_row_for_each_mode(spark, sf0001):
    got = history.popularity_mode_backtest(spark, sf0001, "2020-01-01 00:00:00", "2020-01-02 00:00:00").collect()
    assert sorted(tuple(r) for r in got) == [(m, 0, None, None) for m in sorted(history.MODES)]


def test_csv_import_keeps_text_and_starts_other_jobs(spark, tmp_path):
    files = {  # made up for the test
        "product_viewed": 'brand,id,f0_,name,original_timestamp,received_at,price\n" A, ""b""\\\r\nc ",v1,12.0,,2025-01-01 10:00:00 UTC,2025-01-01 10:00:01.25 UTC,1.5\n"",v2,,x,bad,2025-01-01 10:00:01 UTC,\n',
        "adds_to_cart": "id,product_id,quantity\nc1,12.0,2\nc1,12.0,2\n",
        "adds_to_wishlist": "id,product_id\nw1,12\n",
        "wishlist_to_cart": "f0_,brand,category,price\n,,,\n12.0,b,c,3\n",
        "order_completed": 'id,products\no1,"[{""product_id"": 12}]"\n',
    }
    for kind, text in files.items():
        (tmp_path / kind).mkdir()
        (tmp_path / kind / "part-0.csv").write_bytes(text.encode())
    out = str(tmp_path / "tables")
    for _ in range(2):
        rows = import_csv_logs(spark, str(tmp_path), out).collect()
        assert len(rows) == 8
    first = next(r for r in rows if r["id"] == "v1")
    assert (first["brand"], first["product_id"], first["name"], first["price"]) == (' A, "b"\\\r\nc ', 12, None, 1.5)
    assert first["event_time"] == dt.datetime(2025, 1, 1, 10)
    assert next(r for r in rows if r["id"] == "v2")["brand"] is None
    assert sum(r["log"] == "wishlist_to_cart" and r["product_id"] is None for r in rows) == 1
    assert [r["product_id"] for r in all_time.product_signals(spark, out, str(tmp_path / "signals")).collect()] == [12]


def test_average_ranks_over_many_partitions(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.choice([None, 0.0, 0.0, float(rng.randrange(40))])) for _ in range(500)] + [(None, 1.0)]
    found = average_ranks(spark.createDataFrame(rows, "mode string, score double").repartition(7), "mode", "score", "rank").collect()
    assert len(found) == len(rows)
    for mode, score, rank in ((r["mode"], r["score"], r["rank"]) for r in found):
        same = [s for m, s in rows if m == mode and s is not None]
        ranked = mode is not None and score is not None
        assert rank == (sum(s < score for s in same) + (same.count(score) + 1) / 2 if ranked else None)
