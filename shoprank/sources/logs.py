"""Readers for the raw logs.

Parquet columns bind by name, so ``spark.read.schema(...)`` is enough. CSV headers bind by
position under an explicit schema, so CSV logs are read as text, then selected by name and
cast with ``try_cast`` (ANSI mode makes a plain cast of bad text fail the job).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.sources.schemas import LOG_SCHEMAS


def table_path(tables_dir: str, kind: str) -> str:
    return f"{tables_dir.rstrip('/')}/{kind}.parquet"


def read_log(spark: SparkSession, path: str, kind: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read one raw log by its declared schema; columns are matched by name.

    In CSV empty text is NULL. The files of a CSV folder must have the same columns in the same order,
    else reading fails.
    """
    schema = LOG_SCHEMAS[kind]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported log format {fmt!r}")
    # multiLine makes a file unsplittable; only turn it on for payloads with raw newlines.
    raw = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
        .option("mode", "PERMISSIVE").option("enforceSchema", False).csv(path)
    )
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(f"`{field.name}`")
            if field.dataType.typeName() == "long":  # exports of columns with gaps write ids as 12.0
                number = value.try_cast("decimal(38,18)")
                value = F.when(number == F.floor(number), number)
            elif field.dataType.typeName() == "string":
                value = F.nullif(value, F.lit(""))
            cols.append(value.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_stored(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """A log exactly as stored, with the stored column types (for profiling)."""
    return spark.read.parquet(table_path(tables_dir, kind))


@dataclass(frozen=True)
class ShopLogs:
    """The five raw logs of one data set, each read by its declared schema."""

    views: DataFrame
    cart: DataFrame
    wishlist: DataFrame
    wishlist_to_cart: DataFrame
    orders: DataFrame


def load_logs(spark: SparkSession, tables_dir: str) -> ShopLogs:
    def read(kind: str) -> DataFrame:
        return read_log(spark, table_path(tables_dir, kind), kind)

    return ShopLogs(
        views=read("product_viewed"),
        cart=read("adds_to_cart"),
        wishlist=read("adds_to_wishlist"),
        wishlist_to_cart=read("wishlist_to_cart"),
        orders=read("order_completed"),
    )
