"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by a hash of their first characters, and only the texts of
groups that still have several members are hashed in full. Only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, settle

PREFIX_CHARS = 256
#: A table of group keys is broadcast up to this many rows (at most 24 bytes each, so 12 MB).
MAX_BROADCAST_GROUPS = 500_000


def find_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Group equal texts and choose the row that stays, the one with the largest ``doc_id``.

    Returns the columns of ``docs`` but for ``text`` in a struct ``row``, with ``keep_id``, ``group_size`` and ``kept``.
    One row comes back for each row of ``docs``. A null text equals an empty one. Of rows with
    the same text and the same ``doc_id`` exactly one is kept; a null ``doc_id`` stays only if its
    group has no other. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        text.alias("text"),
        F.octet_length(text).alias("size"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
    )
    by_size = _still_grouped(sized, _repeated(sized, "size"), "size")
    by_prefix = _still_grouped(sized, _repeated(by_size.where("grouped"), "size", "prefix"), "size", "prefix")
    rows = settle(
        by_prefix.select(
            "row",
            F.monotonically_increasing_id().alias("row_id"),
            F.when(F.col("grouped"), F.sha2("text", 256)).alias("content"),
        )
    )
    groups = settle(
        rows.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.max(F.struct("row.doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    grouped = rows.where(F.col("content").isNotNull()).join(groups, "content", "left")
    alone = rows.where(F.col("content").isNull()).select(
        "row", "row_id", F.lit(None).cast("struct<doc_id:bigint,row_id:bigint>").alias("keep"), F.lit(None).cast("bigint").alias("group_size")
    )
    return grouped.select(*alone.columns).unionByName(alone).select(
        "row",
        F.when(F.col("keep").isNull(), F.col("row.doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
    )


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    return settle(rows.groupBy(*keys).count().where("count > 1").select(*keys))


def _still_grouped(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Mark the rows whose group has several members.

    With more groups than may be broadcast every row is marked: the result stays the same, as
    the next hash separates the texts, and no text has to be shuffled to find out.
    """
    if groups.count() > MAX_BROADCAST_GROUPS:
        return rows.withColumn("grouped", F.lit(True))
    marked = F.broadcast(groups.withColumn("grouped", F.lit(True)))
    return rows.join(marked, list(keys), "left").withColumn("grouped", F.coalesce("grouped", F.lit(False)))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, and the SHA-256 of the text."""
    docs = read_documents(spark, tables_dir)
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    found = find_copies(docs.select("doc_id", "text", digest.alias("text_sha256")))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")
