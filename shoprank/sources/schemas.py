"""Declared schemas of the raw logs, as the event warehouse exports them.

Columns are matched by name, so extra columns in a file are ignored and missing ones read as
NULL. Event time stays text here: the apps send it as a string with a zone word, and it is
parsed by ``shoprank.functions.time.parse_event_time``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Log kind -> stored table name and schema.
PRODUCT_VIEWED = _schema(
    ("id", S), ("f0_", L), ("brand", S), ("category", S), ("name", S), ("event", S),
    ("event_text", S), ("price", D), ("original_timestamp", S), ("timestamp", S), ("received_at", TS),
)
ADDS_TO_CART = _schema(
    ("id", S), ("product_id", L), ("brand", S), ("category", S), ("name", S), ("price", D),
    ("quantity", D), ("original_timestamp", S), ("timestamp", S), ("received_at", TS),
)
ADDS_TO_WISHLIST = _schema(
    ("id", S), ("product_id", L), ("brand", S), ("category", S), ("price", D),
    ("original_timestamp", S), ("timestamp", S), ("received_at", TS),
)
WISHLIST_TO_CART = _schema(("f0_", L), ("brand", S), ("category", S), ("price", D))
ORDER_COMPLETED = _schema(
    ("id", S), ("products", S), ("original_timestamp", S), ("timestamp", S), ("received_at", TS),
)

LOG_SCHEMAS: dict[str, T.StructType] = {
    "product_viewed": PRODUCT_VIEWED,
    "adds_to_cart": ADDS_TO_CART,
    "adds_to_wishlist": ADDS_TO_WISHLIST,
    "wishlist_to_cart": WISHLIST_TO_CART,
    "order_completed": ORDER_COMPLETED,
}

# One element of an order's ``products`` list. Leaves are text so that 101, "101" and
# "101.0" are all accepted; they are cast after repair.
ORDER_LINE_FIELDS = (
    "product_id", "brand", "name", "category", "price", "quantity",
    "item_id", "item_brand", "item_name", "item_price", "item_quantity",
    "coupon", "currency", "category_id", "image_url", "size",
)
ORDER_LINE = T.ArrayType(_schema(*((f, S) for f in ORDER_LINE_FIELDS)))
