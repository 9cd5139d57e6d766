"""Per-key signals: counts and sums of each log over all history, a trailing window or with
recency weights, and the join of the four signals into one table.

Every aggregate groups on the key after dropping NULL keys, so the hot product (a tenth of
every log) is absorbed by the partial, map-side aggregate before the shuffle. The per-key
results share the key's hash partitioning, so joining them adds no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprank.functions.time import recency_weight
from shoprank.operators.orders import backfill_category

GRAINS = ("product_id", "brand", "category")


def _by_key(df: DataFrame, key: str) -> DataFrame:
    if key not in df.columns:
        raise ValueError(f"log has no column {key!r}")
    return df.where(F.col(key).isNotNull())


def _sum0(col: str):
    return F.coalesce(F.sum(col), F.lit(0.0))


def click_counts(views: DataFrame, key: str) -> DataFrame:
    return _by_key(views, key).groupBy(key).agg(F.count(F.lit(1)).alias("clicks"))


def purchase_totals(lines: DataFrame, key: str) -> DataFrame:
    """Revenue (line prices, not times quantity), units, and the number of lines."""
    return _by_key(lines, key).groupBy(key).agg(
        _sum0("price").alias("price"),
        _sum0("quantity").alias("no_of_purchases"),
        F.count(F.lit(1)).alias("no_of_unique_purchases"),
    )


def category_purchase_totals(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """``purchase_totals`` by category, for lines whose missing categories come from the brand ``lookup``.

    Lines are summed by brand and own category first. Only these sums are shuffled and meet the
    lookup, so a brand that sells a third of all lines is one row by then."""
    sums = lines.groupBy("brand", "category").agg(
        F.sum("price").alias("price"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    return backfill_category(sums, lookup, sums.columns).groupBy("category").agg(
        _sum0("price").alias("price"),
        _sum0("quantity").alias("no_of_purchases"),
        F.sum("lines").alias("no_of_unique_purchases"),
    )


def wishlist_to_cart_totals(moves: DataFrame, key: str) -> DataFrame:
    return _by_key(moves, key).groupBy(key).agg(
        _sum0("price").alias("price"), F.count(F.lit(1)).alias("adds_to_cart_from_wishlist")
    )


def wishlist_add_totals(wishlist: DataFrame, key: str) -> DataFrame:
    return _by_key(wishlist, key).groupBy(key).agg(
        _sum0("price").alias("price"), F.count(F.lit(1)).alias("no_of_adds_to_wishlist")
    )


def cart_totals(cart: DataFrame, key: str) -> DataFrame:
    """Sums of price and units; ``no_of_adds_to_cart`` counts events, not units."""
    return _by_key(cart, key).groupBy(key).agg(
        _sum0("price").alias("price"),
        _sum0("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("no_of_adds_to_cart"),
    )


def join_signals(frames: Sequence[DataFrame], key: str, how: str = "inner") -> DataFrame:
    """Join per-key signal tables on ``key``. ``inner`` keeps keys present in every table;
    ``outer`` keeps keys present in any and counts a missing signal as 0."""
    if how not in ("inner", "outer"):
        raise ValueError(f"unsupported join {how!r}")
    if how == "outer":
        return _stack_signals(frames, key)
    joined = frames[0]
    for frame in frames[1:]:
        joined = joined.join(frame, key, "inner")
    return joined


def _stack_signals(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Keys of any table, by one union and one aggregate. Each table has one row per key, so
    the maximum of a measure is its only value; a missing numeric measure counts as 0.
    Chained full outer joins would shuffle the joined table again at every step, since the
    coalesced key of a full outer join keeps no partitioning."""
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    numeric = {f.name for f in stacked.schema.fields if isinstance(f.dataType, T.NumericType)}
    measures = [c for frame in frames for c in frame.columns if c != key]
    return stacked.groupBy(key).agg(
        *[(F.coalesce(F.max(c), F.lit(0).cast(stacked.schema[c].dataType)) if c in numeric else F.max(c)).alias(c)
          for c in measures]
    )


def weighted_counts(
    df: DataFrame, key: str, as_of, rate: float, count_name: str, weighted_name: str,
    quantity_weighted_name: str | None = None,
) -> DataFrame:
    """Recency-weighted signal: row count times the sum of row weights.

    NULL weights (NULL or future event time) count as rows but add nothing; an all-NULL sum
    is 0. With ``quantity_weighted_name`` the sum of ``quantity`` times the same weight sum is
    added as well.
    """
    rows = _by_key(df, key).withColumn("_w", recency_weight("event_time", as_of, rate))
    aggs = [F.count(F.lit(1)).alias(count_name), _sum0("_w").alias("_sw")]
    if quantity_weighted_name:
        aggs.append(_sum0("quantity").alias("_units"))
    out = rows.groupBy(key).agg(*aggs).withColumn(weighted_name, F.col(count_name) * F.col("_sw"))
    if quantity_weighted_name:
        out = out.withColumn(quantity_weighted_name, F.col("_units") * F.col("_sw"))
    return out.drop("_sw", "_units")


def lookup_key(signals: DataFrame, key: str, value) -> DataFrame:
    """The signal row of one key value (exact match), or no rows."""
    return signals.where(F.col(key) == F.lit(value))
