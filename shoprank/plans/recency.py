"""Recency-weighted signals over all history and the fixed-weight scores built on them.

Each row is weighted by its age in whole days before ``as_of``: 1 at age 0, else
``1 / ln(rate * age)``. A key's weighted signal is its row count times the sum of its row
weights, so it grows with the square of activity, as the ranking intends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprank.operators.scoring import fixed_weights, score_signals
from shoprank.operators.signals import join_signals, weighted_counts
from shoprank.plans.defaults import AS_OF, DECAY_RATE, FIXED_IMPORTANCES, W_PURCHASE
from shoprank.plans.inputs import Conformed, conformed_logs

WEIGHTED_SIGNALS = (
    "weighted_clicks", "weighted_adds_to_wishlist", "weighted_adds_to_cart",
    "weighted_unique_purchases", "weighted_purchases",
)
WEIGHTED_SCORE_COLUMNS = (
    "weighted_clicks", "weighted_adds_to_wishlist", "weighted_adds_to_cart", "weighted_purchases", "popularity_score",
)


def weighted_clicks(logs: Conformed, key: str, as_of: str, rate: float) -> DataFrame:
    return weighted_counts(logs.views, key, as_of, rate, "clicks", "weighted_clicks")


def weighted_purchases(logs: Conformed, key: str, as_of: str, rate: float) -> DataFrame:
    return weighted_counts(
        logs.lines(backfill=key == "category"), key, as_of, rate, "no_of_unique_purchases", "weighted_unique_purchases",
        quantity_weighted_name="weighted_purchases",
    )


def weighted_wishlist_adds(logs: Conformed, key: str, as_of: str, rate: float) -> DataFrame:
    return weighted_counts(logs.wishlist, key, as_of, rate, "no_of_adds_to_wishlist", "weighted_adds_to_wishlist")


def weighted_cart_adds(logs: Conformed, key: str, as_of: str, rate: float) -> DataFrame:
    return weighted_counts(logs.cart, key, as_of, rate, "no_of_adds_to_cart", "weighted_adds_to_cart")


def weighted_signals_of(logs: Conformed, key: str, as_of: str, rate: float) -> DataFrame:
    joined = join_signals(
        [
            weighted_clicks(logs, key, as_of, rate),
            weighted_wishlist_adds(logs, key, as_of, rate),
            weighted_cart_adds(logs, key, as_of, rate),
            weighted_purchases(logs, key, as_of, rate),
        ],
        key,
    )
    return joined.select(key, *WEIGHTED_SIGNALS)


def weighted_scores(signals: DataFrame, key: str, weights) -> DataFrame:
    return score_signals(
        signals, key, purchases="weighted_purchases", clicks="weighted_clicks",
        wishlist="weighted_adds_to_wishlist", cart="weighted_adds_to_cart", weights=weights,
    ).select(key, *WEIGHTED_SCORE_COLUMNS)


def brand_weighted_signals(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    return weighted_signals_of(conformed_logs(spark, tables_dir), "brand", as_of, rate)


def category_weighted_clicks(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    return weighted_clicks(conformed_logs(spark, tables_dir), "category", as_of, rate)


def category_weighted_purchases(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    out = weighted_purchases(conformed_logs(spark, tables_dir), "category", as_of, rate)
    return out.select("category", "no_of_unique_purchases", "weighted_unique_purchases")


def category_weighted_wishlist_adds(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    return weighted_wishlist_adds(conformed_logs(spark, tables_dir), "category", as_of, rate)


def category_weighted_cart_adds(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    return weighted_cart_adds(conformed_logs(spark, tables_dir), "category", as_of, rate)


def brand_popularity_recency_fixed_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    signals = brand_weighted_signals(spark, tables_dir, as_of, rate)
    return weighted_scores(signals, "brand", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))


def product_popularity_recency_fixed_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, rate: float = DECAY_RATE) -> DataFrame:
    signals = weighted_signals_of(conformed_logs(spark, tables_dir), "product_id", as_of, rate)
    return weighted_scores(signals, "product_id", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))
