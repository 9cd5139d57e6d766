"""Jobs over single logs: conformed tables, order lines and their quarantine, the brand
category lookup, log profiles and view statistics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.functions.time import age_days, recency_weight
from shoprank.operators.orders import brand_category_lookup as _brand_category_lookup
from shoprank.operators.orders import backfill_category, lines_of_parsed, parse_orders, rejected_of_parsed
from shoprank.operators.orders import rejected_order_payloads as _rejected
from shoprank.operators.profile import column_profile, distinct_count, value_counts
from shoprank.plans.inputs import conformed_logs
from shoprank.session import output_path
from shoprank.sources.logs import read_stored
from shoprank.sources.schemas import LOG_SCHEMAS
from shoprank.sources.sinks import replace_table

from shoprank.plans.defaults import AS_OF, DECAY_RATE


def conformed_product_views(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed product views with a parsed event time, written as a table (replacing a prior run)."""
    views = conformed_logs(spark, tables_dir).views
    return replace_table(spark, views, out or output_path(spark, "conformed_product_views"))


def conformed_cart_adds(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    cart = conformed_logs(spark, tables_dir).cart
    return replace_table(spark, cart, out or output_path(spark, "conformed_cart_adds"))


def conformed_wishlist_adds(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    wishlist = conformed_logs(spark, tables_dir).wishlist
    return replace_table(spark, wishlist, out or output_path(spark, "conformed_wishlist_adds"))


def conformed_wishlist_to_cart(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    moves = conformed_logs(spark, tables_dir).wishlist_to_cart
    return replace_table(spark, moves, out or output_path(spark, "conformed_wishlist_to_cart"))


def completed_order_lines(
    spark: SparkSession, tables_dir: str, out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Repaired order lines, written as a table; unreadable payloads go to the quarantine table."""
    logs, target = conformed_logs(spark, tables_dir), out or output_path(spark, "completed_order_lines")
    # Both tables come from one parse of each payload, the costliest step of the job; a lost
    # executor's share of the persisted parse is recomputed from its lineage.
    parsed = parse_orders(logs.orders).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_quarantine(spark, rejected_of_parsed(parsed), quarantine or output_path(spark, "rejected_order_payloads"))
        # Stored first, the lookup has a known size, so a small one is broadcast and no line is shuffled.
        lookup = replace_table(spark, _brand_category_lookup(logs.views), f"{target}_categories")
        return replace_table(spark, backfill_category(lines_of_parsed(parsed, None), lookup), target)
    finally:
        parsed.unpersist()


def quarantine_orders(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Write unreadable payloads to the quarantine table, and their number to the table ``<path>_count``."""
    return _write_quarantine(spark, _rejected(orders), path)


def _write_quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> DataFrame:
    written = replace_table(spark, rejected, path)
    written.agg(F.count(F.lit(1)).alias("rejected_orders")).write.mode("overwrite").parquet(f"{path}_count")
    return written


def rejected_order_payloads(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Orders with a present but unreadable payload, written to the quarantine table.

    Their number goes to a table beside it, whose name ends in ``_count``.
    """
    orders = conformed_logs(spark, tables_dir).orders
    return quarantine_orders(spark, orders, out or output_path(spark, "rejected_order_payloads"))


def brand_category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _brand_category_lookup(conformed_logs(spark, tables_dir).views)


def log_column_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, stored type and non-null count of every column of the five logs."""
    return column_profile({kind: read_stored(spark, tables_dir, kind) for kind in LOG_SCHEMAS})


def view_brand_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts(conformed_logs(spark, tables_dir).views, "brand", "views")


def distinct_view_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_count(conformed_logs(spark, tables_dir).views, "brand", "brands")


def view_recency_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    views = conformed_logs(spark, tables_dir).views
    return views.select(
        "id", "event_time",
        age_days("event_time", as_of).alias("age_days"),
        recency_weight("event_time", as_of, rate).alias("recency_weight"),
    )
