"""Removal of lines that many documents share.

Lines are reduced to hashes, range-partitioned and grouped by hash and document, so that a line
found everywhere spreads over partitions. The result is a bitmap of lines to keep for each
document, and the texts are only touched when the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.corpus import BLANKS, lower_ascii, read_documents, settle

MIN_CHARS = 20
MIN_DOCS = 3


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Find the lines each document has to give up to a later one.

    A line is compared by its key: blanks stripped at both ends, A-Z lower-cased. Keys of at least
    ``min_chars`` code points that at least ``min_docs`` documents hold stay only in the largest ``doc_id``
    holding them, there with all their repeats.

    Returns ``doc_id``, ``text_key`` (a hash that tells apart texts under a repeated ``doc_id``) and
    ``keep``: (word, bits) pairs, where bit b of word w is set if line 64 w + b stays. Words in which
    every line stays are left out, and so are documents that keep all their lines. Rows without a
    ``doc_id`` neither count nor lose lines.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
    keyed = lines.withColumn("key", lower_ascii(F.trim("line", F.lit(BLANKS)))).where(F.char_length("key") >= min_chars)
    # 96 bits of hash: among 10^12 lines a false match is unlikely.
    hashed = settle(keyed.select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "doc_id", "text_key", "line_no"))

    ordered = hashed.repartitionByRange("hash", "doc_id").sortWithinPartitions("hash", "check", F.desc("doc_id"), "text_key", "line_no")
    holders = ordered.groupBy("hash", "check", "doc_id").agg(F.lit(1).alias("one"))
    shared = settle(
        holders.groupBy("hash", "check")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("stays_in"))
        .where(F.col("n_docs") >= min_docs)
        .select("hash", "check", "stays_in")
    )
    dropped = hashed.join(shared, ["hash", "check"]).where("doc_id < stays_in")
    bit = F.expr("shiftleft(1L, line_no % 64)")
    words = dropped.groupBy("doc_id", "text_key", F.expr("line_no div 64").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("word", "bits")).alias("keep"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Apply the bitmaps: ``row`` (the columns of ``docs``), ``kept_text``, ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping. A null or empty text is one empty line, which stays.
    """
    keep = keep_bitmaps(docs, min_chars, min_docs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    keep = keep.select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"), F.map_from_entries("keep").alias("keep"))
    joined = rows.join(keep, (F.col("row.doc_id") == F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")

    lines = joined.select("row", "keep", _lines(F.col("row.text")).alias("lines"))
    stay = F.expr("filter(lines, (line, i) -> (shiftright(coalesce(try_element_at(keep, i div 64), -1L), i % 64) & 1L) = 1L)")
    kept = lines.select("row", F.size("lines").alias("n_lines"), F.when(F.col("keep").isNull(), F.col("lines")).otherwise(stay).alias("stay"))
    return kept.select(
        "row",
        F.array_join("stay", "\n").alias("kept_text"),
        F.col("n_lines").cast("long").alias("n_lines"),
        (F.col("n_lines") - F.size("stay")).cast("long").alias("n_dropped"),
    )


def repeated_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line count, the lines it loses to others, and the SHA-256 of what is left."""
    kept = drop_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
