"""Streaming versions of the order-line split, the all-time product signals and the daily
brand view counts.

Sources are folders of Parquet files, one log per file-name prefix, read in file order with a
bounded size of each micro-batch. Sinks are written from ``foreachBatch``:

- order lines and quarantined payloads append one folder per batch id; a batch replayed after
  a failure overwrites its own folder, so each input row lands exactly once;
- running totals (per product, per brand and day) are kept in the streaming state with no
  watermark, so no late row is ever dropped, and each batch upserts the changed keys into a
  keyed table; replaying a batch upserts the same totals again and changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoprank.operators.conform import conform_cart, conform_orders, conform_views, conform_wishlist_to_cart
from shoprank.operators.orders import LINE_COLUMNS, lines_of_parsed, order_lines, parse_orders, rejected_of_parsed
from shoprank.session import checkpoint_dir, output_path
from shoprank.sources.schemas import LOG_SCHEMAS
from shoprank.sources.sinks import read_keyed_table, upsert_by_key

BATCH_PREFIX = "batch="
#: A micro-batch takes files of a log up to this size. Each one costs a round of state and table writes, however few rows it has.
BATCH_BYTES = 1 << 30


def log_stream(spark: SparkSession, source_dir: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one log from ``source_dir`` by its declared schema: files ``<kind>*.parquet``, or the part
    files of table folders of such a name. Micro-batches are bounded by size unless a number of files is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (
        spark.readStream.schema(LOG_SCHEMAS[kind])
        .option(*limit)
        .parquet(f"{source_dir.rstrip('/')}/{kind}*.parquet")
    )


def _tag(source_dir: str) -> str:
    return hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:12]


def stream_paths(spark: SparkSession, name: str, source_dir: str) -> tuple[str, str]:
    """Default (checkpoint, output) folders of a streaming job over one source folder."""
    out = output_path(spark, f"streaming/{name}-{_tag(source_dir)}")
    base = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    # The checkpoint belongs to one (source, output) pair: a new output folder starts afresh.
    return f"{base}/shoprank-streams/{name}-{_tag(source_dir + '|' + out)}", out


def _append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_PREFIX}{batch_id}")


def read_appended(spark: SparkSession, table: str, schema) -> DataFrame:
    """All batches of an append-only table written by these jobs."""
    from shoprank.sources.sinks import _fs

    fs, root, _ = _fs(spark, table)
    if not fs.exists(root) or not [s for s in fs.listStatus(root) if s.getPath().getName().startswith(BATCH_PREFIX)]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH_PREFIX}*").select(*schema.fieldNames())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- order lines --------------------------------------------------------------------------

def start_order_lines(spark: SparkSession, source_dir: str, lines_table: str, quarantine_table: str,
                      checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    orders = conform_orders(log_stream(spark, source_dir, "order_completed", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        # One parse of each payload serves both the lines and the quarantine.
        parsed = parse_orders(batch).persist()
        _append_batch(lines_of_parsed(parsed, None), lines_table, batch_id)
        _append_batch(rejected_of_parsed(parsed), quarantine_table, batch_id)
        parsed.unpersist()

    writer = orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of every order streamed so far (category not back-filled)."""
    checkpoint, out = stream_paths(spark, "order_lines", tables_dir)
    lines_table, quarantine = f"{out}/lines", f"{out}/rejected"
    _run(start_order_lines(spark, tables_dir, lines_table, quarantine, checkpoint))
    schema = order_lines(conform_orders(spark.createDataFrame([], LOG_SCHEMAS["order_completed"])), None).schema
    return read_appended(spark, lines_table, schema).select(*LINE_COLUMNS)


def _upsert_batch(spark: SparkSession, batch: DataFrame, table: str, key: str | list[str]) -> None:
    """Upsert a micro-batch. An upsert reads its rows twice, so they are kept meanwhile and the stream's state is updated once."""
    batch.persist()
    try:
        upsert_by_key(spark, batch, table, key)
    finally:
        batch.unpersist()


# ---- per-product signals ------------------------------------------------------------------

SIGNALS = ("clicks", "no_of_purchases", "no_of_unique_purchases", "adds_to_cart_from_wishlist", "no_of_adds_to_cart")


def signal_increments(views: DataFrame, orders: DataFrame, moves: DataFrame, cart: DataFrame) -> DataFrame:
    """One row per event with its contribution to each per-product signal."""
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)
    one = F.lit(1).cast("bigint")

    def inc(df, clicks=zero_l, units=zero_d, lines=zero_l, moved=zero_l, carts=zero_l):
        return df.where(F.col("product_id").isNotNull()).select(
            "product_id", clicks.alias("clicks"), units.alias("no_of_purchases"), lines.alias("no_of_unique_purchases"),
            moved.alias("adds_to_cart_from_wishlist"), carts.alias("no_of_adds_to_cart"),
        )

    return (
        inc(views, clicks=one)
        .unionByName(inc(order_lines(orders, None), units=F.col("quantity"), lines=one))
        .unionByName(inc(moves, moved=one))
        .unionByName(inc(cart, carts=one))
    )


def running_totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in SIGNALS])


def start_product_signals(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    views = conform_views(log_stream(spark, source_dir, "product_viewed", max_files_per_trigger))
    orders = conform_orders(log_stream(spark, source_dir, "order_completed", max_files_per_trigger))
    moves = conform_wishlist_to_cart(log_stream(spark, source_dir, "wishlist_to_cart", max_files_per_trigger))
    cart = conform_cart(log_stream(spark, source_dir, "adds_to_cart", max_files_per_trigger))
    totals = running_totals(signal_increments(views, orders, moves, cart))

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert_batch(spark, batch, table, "product_id")

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_signals(totals: DataFrame) -> DataFrame:
    """Products present in all four logs, from the running totals."""
    present = (F.col("clicks") > 0) & (F.col("no_of_unique_purchases") > 0) & (F.col("adds_to_cart_from_wishlist") > 0) & (F.col("no_of_adds_to_cart") > 0)
    return totals.where(present).select("product_id", *SIGNALS)


def streaming_product_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = stream_paths(spark, "product_signals", tables_dir)
    table = f"{out}/totals"
    _run(start_product_signals(spark, tables_dir, table, checkpoint))
    totals = read_keyed_table(spark, table)
    if totals is None:
        raise ValueError("the signal stream has produced no totals")
    return current_signals(totals)


# ---- per-brand daily views ----------------------------------------------------------------

def daily_brand_views(views: DataFrame) -> DataFrame:
    dated = views.where(F.col("brand").isNotNull() & F.col("event_time").isNotNull())
    return dated.groupBy("brand", F.to_date("event_time").alias("event_date")).agg(F.count(F.lit(1)).alias("views"))


def start_daily_brand_views(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    views = conform_views(log_stream(spark, source_dir, "product_viewed", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert_batch(spark, batch, table, ["brand", "event_date"])

    writer = daily_brand_views(views).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_daily_brand_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = stream_paths(spark, "daily_brand_views", tables_dir)
    table = f"{out}/views"
    _run(start_daily_brand_views(spark, tables_dir, table, checkpoint))
    result = read_keyed_table(spark, table)
    if result is None:
        raise ValueError("the view stream has produced no counts")
    return result.select("brand", "event_date", F.col("views").cast("bigint"))
