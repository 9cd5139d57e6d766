"""Typed, renamed views of the raw logs, each with a parsed ``event_time``.

Text columns are passed through unchanged: brand spelling variants (case, stray spaces,
Unicode form) are kept as separate values, as every downstream job expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.functions.time import parse_event_time


def conform_views(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id", F.col("f0_").alias("product_id"), "brand", "category", "name", "price",
        parse_event_time("original_timestamp").alias("event_time"), "received_at",
    )


def conform_cart(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id", "product_id", "brand", "category", "name", "price", "quantity",
        parse_event_time("original_timestamp").alias("event_time"), "received_at",
    )


def conform_wishlist(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id", "product_id", "brand", "category", "price",
        parse_event_time("original_timestamp").alias("event_time"), "received_at",
    )


def conform_wishlist_to_cart(raw: DataFrame) -> DataFrame:
    """The export has no event id and no time, so it serves all-time jobs only."""
    return raw.select(F.col("f0_").alias("product_id"), "brand", "category", "price")


def conform_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("order_id"), "products",
        parse_event_time("original_timestamp").alias("event_time"), "received_at",
    )
