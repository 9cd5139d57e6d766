"""Signals and fixed-weight scores over a trailing window before a reference time.

A row is in the window when its event-time date is after ``date(as_of)`` minus the window
(14 days, or calendar months with the day clamped); there is no upper bound, and rows with
no readable event time are out. Orders are filtered by their own time before they are split
into lines, and the brand lookup that back-fills categories sees only in-window views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.functions.time import in_trailing_days, in_trailing_months, may_be_after, window_start_date
from shoprank.operators.scoring import fixed_weights, score_signals
from shoprank.operators.signals import cart_totals, click_counts, join_signals, wishlist_add_totals
from shoprank.plans.defaults import AS_OF, EARLIER_AS_OF, FIXED_IMPORTANCES, W_PURCHASE, WINDOW_DAYS, WINDOW_MONTHS
from shoprank.plans.inputs import Conformed, conformed_logs
from shoprank.session import output_path, reliable_checkpoint
from shoprank.sources.logs import load_logs
from shoprank.operators.conform import conform_cart, conform_orders, conform_views, conform_wishlist
from shoprank.sources.sinks import overwrite_keyed_table, upsert_by_key

WINDOW_SIGNALS = ("clicks", "no_of_purchases", "no_of_unique_purchases", "no_of_adds_to_wishlist", "no_of_adds_to_cart")
WINDOW_SCORE_COLUMNS = ("clicks", "no_of_adds_to_wishlist", "no_of_adds_to_cart", "no_of_purchases", "popularity_score")


def windowed_logs(spark: SparkSession, tables_dir: str, as_of: str, days: int | None = None, months: int | None = None) -> Conformed:
    """The event logs restricted to the trailing window (the wishlist-to-cart export has no
    time and is left out)."""
    if (days is None) == (months is None):
        raise ValueError("give exactly one of days or months")
    first = window_start_date(as_of, days=days, months=months)

    def inside(df: DataFrame) -> DataFrame:
        test = in_trailing_days("event_time", as_of, days) if days is not None else in_trailing_months("event_time", as_of, months)
        return df.where(test)

    raw = load_logs(spark, tables_dir)

    def pruned(df: DataFrame) -> DataFrame:
        # A cheap test on the stored text first; it keeps every row the exact test keeps.
        return df.where(may_be_after("original_timestamp", first))

    return Conformed(
        views=inside(conform_views(pruned(raw.views))),
        cart=inside(conform_cart(pruned(raw.cart))),
        wishlist=inside(conform_wishlist(pruned(raw.wishlist))),
        wishlist_to_cart=None,
        orders=inside(conform_orders(pruned(raw.orders))),
    )


def window_signals_of(logs: Conformed, key: str) -> DataFrame:
    joined = join_signals(
        [
            click_counts(logs.views, key),
            logs.purchases(key).drop("price"),
            wishlist_add_totals(logs.wishlist, key).drop("price"),
            cart_totals(logs.cart, key).drop("price", "quantity"),
        ],
        key,
    )
    return joined.select(key, *WINDOW_SIGNALS)


def window_scores(signals: DataFrame, key: str, weights) -> DataFrame:
    return score_signals(
        signals, key, purchases="no_of_purchases", clicks="clicks",
        wishlist="no_of_adds_to_wishlist", cart="no_of_adds_to_cart", weights=weights,
    ).select(key, *WINDOW_SCORE_COLUMNS)


def brand_signals_14_days(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    return window_signals_of(windowed_logs(spark, tables_dir, as_of, days=days), "brand")


def brand_signals_1_month(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, months: int = WINDOW_MONTHS) -> DataFrame:
    return window_signals_of(windowed_logs(spark, tables_dir, as_of, months=months), "brand")


def brand_popularity_14_days_fixed_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    signals = brand_signals_14_days(spark, tables_dir, as_of, days)
    return window_scores(signals, "brand", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))


def brand_popularity_1_month_fixed_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, months: int = WINDOW_MONTHS) -> DataFrame:
    signals = brand_signals_1_month(spark, tables_dir, as_of, months)
    return window_scores(signals, "brand", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))


def product_popularity_14_days_fixed_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    signals = window_signals_of(windowed_logs(spark, tables_dir, as_of, days=days), "product_id")
    return window_scores(signals, "product_id", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))


def product_popularity_1_month_fixed_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, months: int = WINDOW_MONTHS) -> DataFrame:
    """The product twin of the monthly brand report."""
    signals = window_signals_of(windowed_logs(spark, tables_dir, as_of, months=months), "product_id")
    return window_scores(signals, "product_id", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))


def category_signals_14_days(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Per-category signals over the trailing 14 days, for categories having every signal."""
    return window_signals_of(windowed_logs(spark, tables_dir, as_of, days=days), "category")


def upsert_brand_scores(
    spark: SparkSession, tables_dir: str, table: str | None = None,
    earlier_as_of: str = EARLIER_AS_OF, as_of: str = AS_OF,
) -> DataFrame:
    """Serve the 14-day brand scores of an earlier run, then upsert a newer run by brand.

    The serving table first holds the earlier run; the newer run's rows replace rows of the
    same brand and the earlier run's other brands stay. Upserting the same rows twice gives
    the same table.
    """
    path = table or output_path(spark, "brand_scores_14_days_serving")

    def run(at: str) -> DataFrame:
        scores = brand_popularity_14_days_fixed_weights(spark, tables_dir, at)
        rows = scores.select("brand", F.lit(at).cast("timestamp_ntz").alias("as_of"), *WINDOW_SCORE_COLUMNS)
        return reliable_checkpoint(spark, rows)  # an upsert reads them twice

    overwrite_keyed_table(spark, run(earlier_as_of), path)
    return upsert_by_key(spark, run(as_of), path, "brand")
