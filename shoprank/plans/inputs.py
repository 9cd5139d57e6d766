"""The five logs of a data set, read by declared schemas and conformed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoprank.operators.conform import (
    conform_cart, conform_orders, conform_views, conform_wishlist, conform_wishlist_to_cart,
)
from shoprank.operators.orders import brand_category_lookup, order_lines
from shoprank.operators.signals import category_purchase_totals, purchase_totals
from shoprank.sources.logs import load_logs


@dataclass(frozen=True)
class Conformed:
    views: DataFrame
    cart: DataFrame
    wishlist: DataFrame
    wishlist_to_cart: DataFrame
    orders: DataFrame

    def lines(self, backfill: bool = True) -> DataFrame:
        """Repaired order lines; the category is back-filled from these views' brand lookup."""
        return order_lines(self.orders, self.views if backfill else None)

    def purchases(self, key: str) -> DataFrame:
        """Purchase totals by ``key``. Only those by category need the brand lookup."""
        lines = self.lines(backfill=False)
        return category_purchase_totals(lines, brand_category_lookup(self.views)) if key == "category" else purchase_totals(lines, key)


def conformed_logs(spark: SparkSession, tables_dir: str) -> Conformed:
    raw = load_logs(spark, tables_dir)
    return Conformed(
        views=conform_views(raw.views),
        cart=conform_cart(raw.cart),
        wishlist=conform_wishlist(raw.wishlist),
        wishlist_to_cart=conform_wishlist_to_cart(raw.wishlist_to_cart),
        orders=conform_orders(raw.orders),
    )
