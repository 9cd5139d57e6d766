"""One table of events from the conformed logs, and its cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = {
    "log": "string", "id": "string", "product_id": "bigint", "brand": "string", "category": "string", "name": "string",
    "price": "double", "quantity": "double", "products": "string", "event_time": "timestamp_ntz", "received_at": "timestamp",
}
#: Of rows that share an id the smallest by these columns stays, NULL last.
DELIVERY_ORDER = ("received_at", "event_time", "product_id", "brand", "category", "price", "quantity", "products")


def stack_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the conformed ``logs`` with their log's name; columns that a log lacks are NULL."""
    stacked = None
    for name, df in logs.items():
        if "order_id" in df.columns:
            df = df.withColumnRenamed("order_id", "id")
        rows = df.select(*[
            (F.lit(name) if c == "log" else F.col(c) if c in df.columns else F.lit(None)).cast(dtype).alias(c)
            for c, dtype in EVENT_COLUMNS.items()
        ])
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per log and message id: the one received first, whole.

    The minimum of a struct is taken map-side first, so a message delivered very often shuffles
    one row per task.
    """
    order = [c for name in DELIVERY_ORDER for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    first = events.groupBy("log", "id").agg(F.min(F.struct(*order)).alias("first"))
    return first.select("log", "id", *[F.col(f"first.{c}").alias(c) for c in DELIVERY_ORDER])
