"""Jobs on the logs' past: the event history, brand spellings, daily scores and a backtest of the scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprank.functions.time import event_date, in_trailing_days, in_trailing_months, recency_weight
from shoprank.operators.brands import spelling_lookup
from shoprank.operators.events import first_deliveries, stack_logs
from shoprank.operators.orders import explode_order_lines, order_lines, parse_orders, repair_line_fields
from shoprank.operators.ranks import average_ranks
from shoprank.operators.scoring import fixed_weights, popularity_score
from shoprank.plans.defaults import AS_OF, DECAY_RATE, EARLIER_AS_OF, FIXED_IMPORTANCES, W_PURCHASE, WINDOW_DAYS, WINDOW_MONTHS
from shoprank.plans.inputs import Conformed, conformed_logs
from shoprank.session import output_path, reliable_checkpoint
from shoprank.sources.sinks import replace_table

SIGNALS = ("purchases", "clicks", "wishlist", "cart")
FIRST_DAY = "2025-01-20"


def deduplicated_event_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Views, cart adds, wishlist adds and orders in one table that holds each message once, however often it was delivered."""
    logs = conformed_logs(spark, tables_dir)
    events = first_deliveries(stack_logs({
        "product_viewed": logs.views, "adds_to_cart": logs.cart, "adds_to_wishlist": logs.wishlist, "order_completed": logs.orders,
    }))
    history = events.select(
        "log", "id", event_date("event_time").alias("event_date"), "event_time", "received_at",
        "product_id", "brand", "category", "price", "quantity", "products",
    )
    return replace_table(spark, history, out or output_path(spark, "event_history"))


def brand_spelling_lookup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every spelling of a brand in the logs with the one that is used most, as a table for jobs by brand."""
    logs = conformed_logs(spark, tables_dir)
    sources = [logs.views, logs.cart, logs.wishlist, logs.wishlist_to_cart, logs.lines(backfill=False)]
    brands = reduce(DataFrame.unionByName, [df.select("brand") for df in sources])
    return replace_table(spark, spelling_lookup(brands), out or output_path(spark, "brand_spelling_lookup"))


def _scored(signals: DataFrame, group: str) -> DataFrame:
    """Add ``popularity_score`` with fixed weights; signals are scaled within each ``group``, of which there are few."""
    ranges = signals.groupBy(group).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in SIGNALS for f in (F.min, F.max)])
    joined = signals.join(F.broadcast(ranges), group)
    low, high = (lambda c: F.col(f"min_{c}")), (lambda c: F.col(f"max_{c}"))
    scaled = joined.withColumns({c: F.when(high(c) > low(c), (F.col(c) - low(c)) / (high(c) - low(c))) for c in SIGNALS})
    scored = popularity_score(scaled, *SIGNALS, weights=fixed_weights(FIXED_IMPORTANCES, W_PURCHASE))
    return scored.select(*signals.columns, "popularity_score")


# ---- daily scores ---------------------------------------------------------------------------

def _utc_date(instant: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def daily_brand_popularity_history(
    spark: SparkSession, tables_dir: str, first: str = FIRST_DAY, last: str = AS_OF[:10], days: int = WINDOW_DAYS,
) -> DataFrame:
    """Each day's 14-day brand scores and ranks, from the rows received before that day.

    Rows are counted by brand, day received and event date first. Only these counts are then
    repeated for the days whose window holds them. Ranks sort a day's brands in one task.
    """
    logs = conformed_logs(spark, tables_dir)
    lines = repair_line_fields(explode_order_lines(parse_orders(logs.orders)))

    def counts(df: DataFrame, signal: str) -> DataFrame:
        amount = F.coalesce(F.sum("quantity"), F.lit(0.0)) if signal == "purchases" else F.count(F.lit(1)).cast("double")
        return df.where(F.col("brand").isNotNull()).groupBy(
            "brand", _utc_date("received_at").alias("received"), event_date("event_time").alias("happened")).agg(
            F.lit(signal).alias("signal"), amount.alias("amount"))

    counted = reduce(DataFrame.unionByName, [
        counts(lines, "purchases"), counts(logs.views, "clicks"), counts(logs.wishlist, "wishlist"), counts(logs.cart, "cart"),
    ])
    start = F.greatest(F.date_add("received", 1), F.lit(first).cast("date"))
    end = F.least(F.date_add("happened", days - 1), F.lit(last).cast("date"))
    seen = counted.where(F.col("received").isNotNull() & F.col("happened").isNotNull() & (start <= end))
    daily = seen.withColumn("as_of", F.explode(F.sequence(start, end))).groupBy("as_of", "brand").agg(
        *[F.sum(F.when(F.col("signal") == s, F.col("amount"))).alias(s) for s in SIGNALS]).na.drop(subset=list(SIGNALS))
    scores = _scored(reliable_checkpoint(spark, daily), "as_of")

    higher = F.expr(
        "count(popularity_score) over (partition by as_of order by popularity_score desc nulls last "
        "range between unbounded preceding and 1e-9D preceding)")
    ranked = scores.withColumn("rank", F.when(F.col("popularity_score").isNotNull(), higher + 1).cast("int"))
    before = Window.partitionBy("brand").orderBy("as_of")
    adjacent = F.lag("as_of").over(before) == F.date_sub("as_of", 1)
    return ranked.select(
        "as_of", "brand", "popularity_score", "rank", F.when(adjacent, F.lag("rank").over(before) - F.col("rank")).alias("rank_change"))


# ---- backtest -------------------------------------------------------------------------------

MODES = ("14_days", "1_month", "all_time", "recency")


def _mode_signals(df: DataFrame, signal: str, cutoff: str, rate: float) -> DataFrame:
    """Each product's ``signal`` in each scoring mode, from one pass over its rows. NULL: none in that mode."""
    amount = F.col("quantity") if signal == "purchases" else F.lit(1.0)
    inside = {
        "14_days": in_trailing_days("event_time", cutoff, WINDOW_DAYS),
        "1_month": in_trailing_months("event_time", cutoff, WINDOW_MONTHS),
        "all_time": F.lit(True),
    }
    totals = df.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        *[F.sum(F.when(test, F.coalesce(amount, F.lit(0.0)))).alias(mode) for mode, test in inside.items()],
        F.coalesce(F.sum(recency_weight("event_time", cutoff, rate)), F.lit(0.0)).alias("weight"),
    ).withColumn("recency", F.col("all_time") * F.col("weight"))
    by_mode = F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("amount")) for m in MODES]))
    return totals.select("product_id", by_mode.alias("m")).select("product_id", "m.mode", F.lit(signal).alias("signal"), "m.amount")


def popularity_mode_backtest(
    spark: SparkSession, tables_dir: str, cutoff: str = EARLIER_AS_OF, until: str = AS_OF, rate: float = DECAY_RATE,
) -> DataFrame:
    """How well each scoring mode, seeing only rows received before ``cutoff``, foretells the units sold from then ``until``.

    Compares the ranks of products by score and by later units, and gives the share of all later units
    that went to the products scored.
    """
    logs = conformed_logs(spark, tables_dir)
    start, end = (F.lit(f"{t} UTC").cast("timestamp") for t in (cutoff, until))
    known = F.col("received_at") < start
    past = Conformed(
        views=logs.views.where(known), cart=logs.cart.where(known), wishlist=logs.wishlist.where(known),
        wishlist_to_cart=None, orders=logs.orders.where(known))
    signals = reduce(DataFrame.unionByName, [
        _mode_signals(df, signal, cutoff, rate)
        for df, signal in [(past.lines(backfill=False), "purchases"), (past.views, "clicks"), (past.wishlist, "wishlist"), (past.cart, "cart")]
    ]).groupBy("mode", "product_id").agg(*[F.max(F.when(F.col("signal") == s, F.col("amount"))).alias(s) for s in SIGNALS])
    scores = _scored(reliable_checkpoint(spark, signals.na.drop(subset=list(SIGNALS))), "mode")

    sold = order_lines(logs.orders.where((F.col("received_at") >= start) & (F.col("received_at") < end)), None)
    later = reliable_checkpoint(spark, sold.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("quantity").alias("units")))
    judged = scores.join(later, "product_id", "left").select(
        "mode", F.round("popularity_score", 9).alias("score"), F.coalesce("units", F.lit(0.0)).alias("units"))
    judged = reliable_checkpoint(spark, judged)
    ranked = average_ranks(average_ranks(judged, "mode", "score", "by_score"), "mode", "units", "by_units")
    results = ranked.groupBy("mode").agg(
        F.count(F.lit(1)).alias("products"), F.corr("by_score", "by_units").alias("rank_correlation"), F.sum("units").alias("captured"))
    total = later.agg(F.sum("units").alias("total")).select("total", F.explode(F.array(*map(F.lit, MODES))).alias("mode"))
    return total.join(results, "mode", "left").select(
        "mode", F.coalesce("products", F.lit(0)).alias("products"), F.nanvl("rank_correlation", F.lit(None).cast("double")).alias("rank_correlation"),
        F.when(F.col("total") != 0, F.coalesce("captured", F.lit(0.0)) / F.col("total")).alias("captured_share"))
