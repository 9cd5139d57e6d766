"""Signal weights and the popularity score.

The score is a weighted mean of four min-max scaled signals: purchases, clicks, the wishlist
signal and cart adds. The purchase weight is either fixed or adapts to the largest learned
importance; each other signal gets its importance times the remaining share.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.operators.scaling import min_max_scale

FEATURES = ("clicks", "wishlist", "cart")


@dataclass(frozen=True)
class Weights:
    purchases: float
    clicks: float
    wishlist: float
    cart: float

    @property
    def total(self) -> float:
        return self.purchases + self.clicks + self.wishlist + self.cart

    def as_dict(self) -> dict[str, float]:
        return {"purchases": self.purchases, "clicks": self.clicks, "wishlist": self.wishlist, "cart": self.cart}


def _importances(imp: Mapping[str, float]) -> dict[str, float]:
    missing = [f for f in FEATURES if f not in imp]
    if missing:
        raise ValueError(f"importances lack {missing}")
    return {f: float(imp[f]) for f in FEATURES}


def normalize_importances(imp: Mapping[str, float]) -> dict[str, float]:
    """Divide by the signed total, so signs are kept and the result sums to 1."""
    imp = _importances(imp)
    total = sum(imp.values())
    if total == 0:
        raise ValueError("importances sum to zero; no weights can be derived")
    return {f: v / total for f, v in imp.items()}


def fixed_weights(imp: Mapping[str, float], w_purchase: float) -> Weights:
    imp = _importances(imp)
    rest = 1.0 - w_purchase
    return Weights(w_purchase, imp["clicks"] * rest, imp["wishlist"] * rest, imp["cart"] * rest)


def adaptive_weights(imp: Mapping[str, float], threshold: float = 0.5, delta: float = 0.15) -> Weights:
    """With ``m`` the largest importance the purchase weight is ``m - delta`` when
    ``m > threshold``, else ``m + delta``."""
    imp = _importances(imp)
    m = max(imp.values())
    w_purchase = m - delta if m > threshold else m + delta
    return fixed_weights(imp, w_purchase)


def popularity_score(
    scaled: DataFrame, purchases: str, clicks: str, wishlist: str, cart: str, weights: Weights
) -> DataFrame:
    """Add ``popularity_score``: weighted sum of the scaled signals over the weight total;
    NULL when any of them is NULL."""
    expr = (
        F.lit(weights.purchases) * F.col(purchases)
        + F.lit(weights.clicks) * F.col(clicks)
        + F.lit(weights.wishlist) * F.col(wishlist)
        + F.lit(weights.cart) * F.col(cart)
    ) / F.lit(weights.total)
    return scaled.withColumn("popularity_score", expr)


def score_signals(
    signals: DataFrame, key: str, purchases: str, clicks: str, wishlist: str, cart: str, weights: Weights
) -> DataFrame:
    """Scale the four signals over all rows and score them; output columns are the key, the
    scaled clicks, wishlist, cart and purchase signals, and the score."""
    scaled = min_max_scale(signals.select(key, clicks, wishlist, cart, purchases), [clicks, wishlist, cart, purchases])
    return popularity_score(scaled, purchases, clicks, wishlist, cart, weights)


def rescale_score(scores: DataFrame, col: str = "popularity_score") -> DataFrame:
    """Stretch a score to [0, 1] over its non-null values; a constant score becomes 0."""
    stats = scores.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    stretched = F.when(F.col(col).isNull(), F.lit(None)).when(hi > lo, (F.col(col) - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return scores.crossJoin(F.broadcast(stats)).withColumn(col, stretched.cast("double")).drop("_lo", "_hi")
