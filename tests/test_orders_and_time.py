"""Hand-built logs covering both payload shapes, every repair rule, the window boundary and
the decay curve. The rows are made up for the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoprank.functions.payload import parse_products
from shoprank.functions.time import age_days, parse_event_time, recency_weight
from shoprank.operators.conform import conform_orders, conform_views
from shoprank.operators.orders import order_lines, rejected_order_payloads
from shoprank.sources.schemas import ORDER_COMPLETED, PRODUCT_VIEWED

AS_OF = "2023-06-15 12:00:00"


def views_df(spark):
    rows = [
        ("v1", 101, "Acme", "Skin", "2023-06-15 08:00:00 UTC", dt.datetime(2023, 6, 15, 8)),
        ("v2", 101, "Acme", "Skin", "2023-06-14 11:00:00.250000 UTC", dt.datetime(2023, 6, 14, 11)),
        ("v3", 101, "Acme", "Skin", "2023-06-01 23:59:59 UTC", dt.datetime(2023, 6, 2)),
        ("v4", 201, "Bloom", "Makeup", "2023-06-02 00:00:00 UTC", dt.datetime(2023, 6, 2)),
        ("v5", 201, "Bloom", "Makeup", "2023-06-10 12:00:00 UTC", dt.datetime(2023, 6, 10, 12)),
        ("v6", 301, "Cedar", "Scent", "2023-06-13 12:00:00 UTC", dt.datetime(2023, 6, 13, 12)),
        ("v7", 102, "Acme", "Hair", "2023-04-05 12:00:00 UTC", dt.datetime(2023, 6, 16)),
        ("v8", 401, "Dune", "Skin", "2023-06-14 13:00:00 UTC", dt.datetime(2023, 6, 14, 13)),
        ("v9", None, None, None, "2023-06-15 13:00:00 UTC", dt.datetime(2023, 6, 15, 13)),
    ]
    data = [(i, p, b, c, None, "product_viewed", "Product Viewed", 10.0, t, t, r) for i, p, b, c, t, r in rows]
    return spark.createDataFrame(data, PRODUCT_VIEWED)


def orders_df(spark):
    payloads = [
        ("o1", "2023-06-14 10:00:00 UTC", '[{"product_id":"101","brand":"Acme","name":"Gel","category":"Skin","price":10,"quantity":2},'
                                          '{"product_id":201,"brand":"Bloom","name":"Tint","category":"Makeup","price":20,"quantity":0}]'),
        ("o2", "2023-06-10 10:00:00 UTC", "[{'item_id': '101', 'item_brand': 'Acme', 'item_name': 'None Such Gel', 'item_price': 10, 'item_quantity': 3, 'coupon': None}]"),
        ("o3", "2023-05-01 10:00:00 UTC", "[{'product_id': '301', 'brand': 'Cedar', 'name': 'Mist', 'category': 'Scent', 'price': 30, 'quantity': 1}, "
                                          "{'product_id': '201', 'brand': 'Bloom', 'name': 'Tint', 'price': 20, 'quantity': 1}]"),
        ("o4", "2023-06-12 10:00:00 UTC", None),
        ("o5", "2023-06-12 11:00:00 UTC", "[]"),
        ("o6", "2023-06-13 10:00:00 UTC", "[{'item_id': '501', 'item_brand': 'Elm', 'item_name': 'Soap'}]"),
        ("o7", "2023-06-13 11:00:00 UTC", "[{'product_id': '601', 'brand': 'Fig', 'name': 'Cut"),
        ("o8", "2023-06-13 12:00:00 UTC", '{"product_id": "601"}'),
        ("o9", "2023-06-13 13:00:00 UTC", '[{"product_id": "601"}] trailing'),
        ("o10", "2023-06-13 14:00:00 UTC", "[{'product_id': '701.0', 'brand': \"O'Neil\", 'name': 'It\\'s \"Q\"', 'price': '5', 'quantity': '2', 'gift': True},]"),
        ("o11", "2023-06-13 15:00:00 UTC", "[null]"),
    ]
    rows = [(i, p, t, t, dt.datetime(2023, 6, 16)) for i, t, p in payloads]
    return spark.createDataFrame(rows, ORDER_COMPLETED)


def test_order_lines_repair(spark):
    lines = order_lines(conform_orders(orders_df(spark)), conform_views(views_df(spark)))
    got = sorted((r.order_id, r.product_id, r.brand, r.name, r.category, r.price, r.quantity) for r in lines.collect())
    assert got == sorted([
        ("o1", 101, "Acme", "Gel", "Skin", 10.0, 2.0),
        ("o1", 201, "Bloom", "Tint", "Makeup", 20.0, 1.0),
        ("o2", 101, "Acme", "None Such Gel", "Hair", 10.0, 3.0),
        ("o3", 301, "Cedar", "Mist", "Scent", 30.0, 1.0),
        ("o3", 201, "Bloom", "Tint", "Makeup", 20.0, 1.0),
        ("o6", 501, "Elm", "Soap", "not set", 0.0, 1.0),
        ("o10", 701, "O'Neil", 'It\'s "Q"', "not set", 5.0, 2.0),
    ])


def test_unreadable_payloads_are_quarantined(spark):
    rejected = sorted(r.order_id for r in rejected_order_payloads(conform_orders(orders_df(spark))).collect())
    assert rejected == ["o11", "o7", "o8", "o9"]


def test_payload_text_is_never_evaluated(spark):
    # A payload that would run code if evaluated is just unreadable text here.
    df = spark.createDataFrame([("__import__('os').system('true')",)], "p string")
    assert df.select(parse_products(F.col("p")).alias("x")).first().x is None


def test_event_time_parse(spark):
    texts = ["2025-01-06 00:06:32.614237 UTC", "2025-02-30 10:15:00 UTC", "", "unknown", "NaT", None,
             "2025-01-06", "2025-01-06 00:06:32.5 UTC", "0000-00-00 00:00:00 UTC"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(parse_event_time("t").alias("e")).collect()]
    assert got == [dt.datetime(2025, 1, 6, 0, 6, 32, 614237), None, None, None, None, None, None,
                   dt.datetime(2025, 1, 6, 0, 6, 32, 500000), None]


def test_age_and_weight_curve(spark):
    views = conform_views(views_df(spark))
    out = {r.id: (r.a, r.w) for r in views.select("id", age_days("event_time", AS_OF).alias("a"),
                                                    recency_weight("event_time", AS_OF, 1.3).alias("w")).collect()}
    expect = {"v1": (0, 1.0), "v2": (1, 3.811495), "v3": (13, 0.353693), "v4": (13, 0.353693), "v5": (5, 0.534244),
              "v6": (2, 1.046560), "v7": (71, 0.220992), "v8": (0, 1.0), "v9": (-1, None)}
    for k, (age, w) in expect.items():
        assert out[k][0] == age
        assert (out[k][1] is None) if w is None else math.isclose(out[k][1], w, abs_tol=1e-6)


def test_weight_edge_rates(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 6, 14, 12),), (dt.datetime(2023, 6, 13, 12),)], "t timestamp_ntz")
    assert df.select(recency_weight("t", AS_OF, 1.0).alias("w")).first().w is None
    w = [r.w for r in df.select(recency_weight("t", AS_OF, 0.51).alias("w")).collect()]
    assert math.isclose(w[0], -1.485124, abs_tol=1e-6) and math.isclose(w[1], 50.49835, abs_tol=1e-5)
    with pytest.raises(ValueError):
        recency_weight("t", AS_OF, 0.5)


def test_long_product_names_are_parsed(spark):
    from pyspark.sql import functions as F

    from shoprank.functions.payload import parse_products

    name = "n" * 100_000
    texts = [(f"[{{'product_id': 1, 'name': '{name}'}}]",), (f'[{{"product_id": 1, "name": "{name}"}}]',)]
    parsed = spark.createDataFrame(texts, "products string").select(F.element_at(parse_products(F.col("products")), 1)["name"].alias("name"))
    assert [r["name"] for r in parsed.collect()] == [name, name]


@pytest.mark.parametrize("write", [repr, ascii])
def test_characters_that_python_escapes_are_read(spark, write):
    names = ["soft\xa0cream", "a\x7fb\x85", "smile \U0001f600", "tag \U000e0041", "back\\xa0slash \\U0001f600", "it's \xe9t\xe9", "two\nlines"]
    payload = write([{"product_id": 1, "name": n} for n in names])
    parsed = spark.createDataFrame([(payload,)], "p string").select(parse_products(F.col("p")).alias("x")).first().x
    assert [r["name"] for r in parsed] == names
