"""Completed orders to repaired, typed order lines.

Steps, in order: drop orders with no payload, read the payload (never evaluating it), split
it into one row per element carrying the order's event time, take each field from its
``item_*`` twin when the own value is missing or zero, cast, default price and quantity, and
fill a missing category from the brand's most recent view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprank.functions.payload import literal_to_json, readable_items, wrap_and_parse

LINE_COLUMNS = ("order_id", "event_time", "product_id", "brand", "name", "category", "price", "quantity")


def parse_orders(orders: DataFrame) -> DataFrame:
    """Add ``items`` (the parsed payload, NULL when unreadable) to conformed orders.

    The rewrite, the parse and the checks are separate projections, so the optimizer keeps
    the costly rewrite to one evaluation per order instead of repeating it in each check.
    """
    return (
        orders.where(F.col("products").isNotNull())
        .withColumn("_json", F.trim(literal_to_json(F.col("products"))))
        .withColumn("_wrapped", wrap_and_parse(F.col("_json")))
        .withColumn("items", readable_items(F.col("_json"), F.col("_wrapped")))
        .drop("_json", "_wrapped")
    )


def rejected_of_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed orders whose payload is present but unreadable, kept for a quarantine table.

    The test is taken from a one-element generator: a filter on ``items`` itself would be
    pushed below the parse with the payload rewrite inlined into it, evaluating it again.
    """
    flagged = parsed.select(
        "order_id", "products", "received_at",
        F.inline(F.array(F.struct(F.col("items").isNull().alias("_unreadable")))),
    )
    return flagged.where(F.col("_unreadable")).select("order_id", "products", "received_at")


def rejected_order_payloads(orders: DataFrame) -> DataFrame:
    """Conformed orders whose payload is present but unreadable."""
    return rejected_of_parsed(parse_orders(orders))


def explode_order_lines(parsed: DataFrame) -> DataFrame:
    """One row per payload element; an empty list or an unreadable payload gives no rows.

    An outer generator plus a filter on the element position is used on purpose: for a plain
    ``inline`` Spark infers a not-null filter on the list and pushes it below the parse,
    which would evaluate the payload rewrite once more for the filter.
    """
    exploded = parsed.select("order_id", "event_time", "received_at", F.posexplode_outer("items").alias("_pos", "_item"))
    return exploded.where(F.col("_pos").isNotNull()).select("order_id", "event_time", "received_at", "_item.*")


def _missing(value: Column, numeric: bool) -> Column:
    zero = value == F.lit("0")
    if numeric:
        zero = zero | (value.try_cast("double") == F.lit(0.0))
    return value.isNull() | F.coalesce(zero, F.lit(False))


def _pick(own: str, twin: str, numeric: bool = False) -> Column:
    """The own value unless missing, null or zero; then the twin if present, else the own value."""
    o, t = F.col(own), F.col(twin)
    return F.when(_missing(o, numeric) & t.isNotNull(), t).otherwise(o)


def integral_id(text: Column) -> Column:
    """An integral number or its text ('101', 101, '101.0') as BIGINT, else NULL."""
    d = text.try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def repair_line_fields(lines: DataFrame) -> DataFrame:
    """Typed and repaired lines, with the time their order was received."""
    quantity = _pick("quantity", "item_quantity", numeric=True).try_cast("double")
    return lines.select(
        "order_id",
        "event_time",
        "received_at",
        integral_id(_pick("product_id", "item_id", numeric=True)).alias("product_id"),
        _pick("brand", "item_brand").alias("brand"),
        _pick("name", "item_name").alias("name"),
        F.when(~_missing(F.col("category"), numeric=False), F.col("category")).alias("category"),
        F.coalesce(_pick("price", "item_price", numeric=True).try_cast("double"), F.lit(0.0)).alias("price"),
        F.when(quantity.isNull() | (quantity == 0.0), F.lit(1.0)).otherwise(quantity).alias("quantity"),
    )


def brand_category_lookup(views: DataFrame) -> DataFrame:
    """One category per viewed brand: that of its latest view by ``received_at``, ties to the
    greatest id, then the greatest category. A NULL category on that view stays NULL.

    The result has one row per brand, so it is small, but its size is not assumed: the join
    that uses it is left to AQE, which broadcasts it once its runtime size is known.
    """
    order = F.struct("received_at", "id", "category")
    return views.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.max_by("category", order).alias("category")
    )


def backfill_category(lines: DataFrame, lookup: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Fill a missing category from the brand lookup (exact brand text), else 'not set'.

    ``lines`` may also be sums of lines by brand and category."""
    filled = lines.join(lookup.withColumnRenamed("category", "brand_category"), "brand", "left")
    return filled.select(
        *[
            F.coalesce("category", "brand_category", F.lit("not set")).alias("category") if c == "category" else c
            for c in columns
        ]
    )


def lines_of_parsed(parsed: DataFrame, views: DataFrame | None) -> DataFrame:
    """Repaired order lines from parsed orders; with ``views`` the category is back-filled
    from the brand lookup, without it a missing category stays NULL."""
    lines = repair_line_fields(explode_order_lines(parsed))
    if views is None:
        return lines.select(*LINE_COLUMNS)
    return backfill_category(lines, brand_category_lookup(views))


def order_lines(orders: DataFrame, views: DataFrame | None) -> DataFrame:
    """Repaired order lines from conformed orders (see ``lines_of_parsed``)."""
    return lines_of_parsed(parse_orders(orders), views)
