"""All-time signals per product, brand or category, and the fixed-weight scores built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators.profile import pair_histograms, signal_correlations as _correlations
from shoprank.operators.scaling import drop_incomplete, min_max_scale
from shoprank.operators.scoring import (
    adaptive_weights, fixed_weights, rescale_score, score_signals,
)
from shoprank.operators.signals import (
    cart_totals, click_counts, join_signals, lookup_key, wishlist_add_totals,
    wishlist_to_cart_totals,
)
from shoprank.plans.defaults import (
    ADAPTIVE_EXAMPLE_IMPORTANCES, FIXED_IMPORTANCES, W_PURCHASE, W_PURCHASE_BRAND,
)
from shoprank.plans.inputs import Conformed, conformed_logs
from shoprank.session import output_path, reliable_checkpoint
from shoprank.sources.sinks import serving_rows, upsert_by_key, write_ranked_csv

SIGNAL_COLUMNS = ("clicks", "no_of_purchases", "no_of_unique_purchases", "adds_to_cart_from_wishlist", "no_of_adds_to_cart")
FEATURES = ("clicks", "adds_to_cart_from_wishlist", "no_of_adds_to_cart")
LABEL = "no_of_unique_purchases"
SCORE_COLUMNS = ("clicks", "adds_to_cart_from_wishlist", "no_of_adds_to_cart", "no_of_purchases", "popularity_score")


def signals_of(logs: Conformed, key: str, how: str = "inner") -> DataFrame:
    """The four all-time signals per key, wishlist-to-cart moves as the wishlist signal."""
    joined = join_signals(
        [
            click_counts(logs.views, key),
            logs.purchases(key).drop("price"),
            wishlist_to_cart_totals(logs.wishlist_to_cart, key).drop("price"),
            cart_totals(logs.cart, key).drop("price", "quantity"),
        ],
        key,
        how,
    )
    return joined.select(key, *SIGNAL_COLUMNS)


def _scores(signals: DataFrame, key: str, weights) -> DataFrame:
    return score_signals(
        signals, key, purchases="no_of_purchases", clicks="clicks",
        wishlist="adds_to_cart_from_wishlist", cart="no_of_adds_to_cart", weights=weights,
    ).select(key, *SCORE_COLUMNS)


# Per-key totals of each log.

def product_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_counts(conformed_logs(spark, tables_dir).views, "product_id")


def brand_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_counts(conformed_logs(spark, tables_dir).views, "brand")


def category_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_counts(conformed_logs(spark, tables_dir).views, "category")


def product_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_logs(spark, tables_dir).purchases("product_id")


def brand_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_logs(spark, tables_dir).purchases("brand")


def category_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_logs(spark, tables_dir).purchases("category")


def product_wishlist_to_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wishlist_to_cart_totals(conformed_logs(spark, tables_dir).wishlist_to_cart, "product_id")


def brand_wishlist_to_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wishlist_to_cart_totals(conformed_logs(spark, tables_dir).wishlist_to_cart, "brand")


def category_wishlist_to_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wishlist_to_cart_totals(conformed_logs(spark, tables_dir).wishlist_to_cart, "category")


def product_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_totals(conformed_logs(spark, tables_dir).cart, "product_id")


def brand_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_totals(conformed_logs(spark, tables_dir).cart, "brand")


def category_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_totals(conformed_logs(spark, tables_dir).cart, "category")


def brand_wishlist_add_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wishlist_add_totals(conformed_logs(spark, tables_dir).wishlist, "brand")


def category_wishlist_add_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wishlist_add_totals(conformed_logs(spark, tables_dir).wishlist, "category")


# Joined signal tables.

def product_signals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Products having all four signals, written as the signal table reused by scoring and training."""
    signals = signals_of(conformed_logs(spark, tables_dir), "product_id")
    path = out or output_path(spark, "product_signals")
    signals.write.mode("overwrite").parquet(path)
    return spark.read.schema(signals.schema).parquet(path)


def brand_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals_of(conformed_logs(spark, tables_dir), "brand")


def category_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals_of(conformed_logs(spark, tables_dir), "category")


def top_viewed_brand(views: DataFrame) -> DataFrame:
    """The brand text with the most views (ties: the smallest text), as a one-row table."""
    counts = views.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("brand").asc()).limit(1).select("brand")


def brand_signal_lookup(spark: SparkSession, tables_dir: str, brand: str | None = None) -> DataFrame:
    """The all-time signal row of one brand (exact text); by default the most viewed brand."""
    logs = conformed_logs(spark, tables_dir)
    signals = signals_of(logs, "brand")
    if brand is not None:
        return lookup_key(signals, "brand", brand)
    return signals.join(top_viewed_brand(logs.views), "brand", "left_semi")


# Profiles of the brand signal table.

def signal_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _correlations(signals_of(conformed_logs(spark, tables_dir), "brand"), list(SIGNAL_COLUMNS))


def signal_pair_histograms(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    cols = ["clicks", "adds_to_cart_from_wishlist", "no_of_adds_to_cart", "no_of_unique_purchases"]
    scaled = min_max_scale(signals_of(conformed_logs(spark, tables_dir), "brand").select(*cols), cols)
    return pair_histograms(scaled, cols, bins)


def training_table(signals: DataFrame, key: str, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Scaled features and label per key; rows with any NULL are dropped."""
    cols = [*features, label]
    return drop_incomplete(min_max_scale(signals.select(key, *cols), cols), cols)


def product_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_table(signals_of(conformed_logs(spark, tables_dir), "product_id"), "product_id")


# Fixed-weight scores.

def _publish_ranked(spark: SparkSession, scores: DataFrame, key: str, name: str, out: str | None) -> DataFrame:
    """Write the ranked CSV from a checkpointed result and return that result."""
    kept = reliable_checkpoint(spark, scores)
    write_ranked_csv(kept, out or output_path(spark, name), "popularity_score", key)
    return kept


def product_popularity_fixed_weights(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    signals = signals_of(conformed_logs(spark, tables_dir), "product_id")
    scores = _scores(signals, "product_id", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))
    return _publish_ranked(spark, scores, "product_id", "product_popularity_fixed_weights", out)


def product_popularity_adaptive_weights(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    signals = signals_of(conformed_logs(spark, tables_dir), "product_id")
    scores = _scores(signals, "product_id", adaptive_weights(ADAPTIVE_EXAMPLE_IMPORTANCES))
    return _publish_ranked(spark, scores, "product_id", "product_popularity_adaptive_weights", out)


def product_popularity_all_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product seen in any log; a missing signal counts as 0."""
    signals = signals_of(conformed_logs(spark, tables_dir), "product_id", how="outer")
    return _scores(signals, "product_id", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))


def brand_popularity_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = signals_of(conformed_logs(spark, tables_dir), "brand")
    return _scores(signals, "brand", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE_BRAND))


def category_popularity_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = signals_of(conformed_logs(spark, tables_dir), "category")
    return _scores(signals, "category", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))


def rescaled_brand_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rescale_score(brand_popularity_fixed_weights(spark, tables_dir)).select("brand", "popularity_score")


SERVING_COLUMNS = (
    "clicks", "no_of_purchases", "no_of_unique_purchases", "adds_to_cart_from_wishlist",
    "no_of_adds_to_cart", "popularity_score",
)


def serving_table(scores: DataFrame, signals: DataFrame, key: str) -> DataFrame:
    """All-text serving rows: the scores plus the scaled unique-purchase count."""
    unique = min_max_scale(signals.select(key, "no_of_unique_purchases"), ["no_of_unique_purchases"])
    return serving_rows(scores.join(unique, key, "left"), key, SERVING_COLUMNS)


def product_serving_rows(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Serving rows of the fixed-weight product scores, upserted by ``product_id``."""
    signals = reliable_checkpoint(spark, signals_of(conformed_logs(spark, tables_dir), "product_id"))
    scores = _scores(signals, "product_id", fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))
    rows = reliable_checkpoint(spark, serving_table(scores, signals, "product_id"))
    upsert_by_key(spark, rows, table or output_path(spark, "product_serving_table"), "product_id")
    return rows
