"""Random shards of a corpus by a two-pass external shuffle.

The first pass scatters records by a seeded hash into buckets that fit in memory, the second
applies a Fisher-Yates shuffle to each bucket. The buckets one after the other are a uniformly
random order of the corpus, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, settle

BUCKET_BYTES = 8 << 20
RUN_BUCKETS = 4096


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal all rows of ``docs`` into shards 0 to ``n_shards - 1`` in random order.

    Returns one struct column ``row`` with the columns of ``docs``, ``shard`` and ``slot``, the place in the
    shard, without gaps from 0. A bucket is chosen by the content of the whole row, so a text, source or
    id that many rows share is spread over all buckets. Null texts count no bytes. With fewer rows
    than shards some shards stay empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("rows")).first()
    n_buckets = -(-total["bytes"] // bucket_bytes) or 1
    columns = [F.col(f"`{c}`") for c in docs.columns]
    scattered = docs.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), *columns).alias("draw"))
    scattered = scattered.withColumn("bucket", F.pmod("draw", F.lit(n_buckets)))

    # Running sums within runs of buckets, and over the runs, so that no task gets all buckets.
    counts = settle(scattered.groupBy("bucket").count().withColumn("run", F.expr(f"bucket div {RUN_BUCKETS}")))
    runs = counts.groupBy("run").agg(F.sum("count").alias("count"))
    runs = runs.select("run", _sum_before(Window.orderBy("run")).alias("run_start"))
    within = counts.select("run", "bucket", _sum_before(Window.partitionBy("run").orderBy("bucket")).alias("start"))
    starts = within.join(runs, "run").select("bucket", (F.col("run_start") + F.col("start")).alias("start"))
    # Collecting after the shuffle keeps a map task from holding its whole input; the sort makes
    # a repeated attempt of a task shuffle the same list.
    buckets = scattered.repartition("bucket").groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("draw", "row"))).alias("records"))
    dealt = buckets.join(starts, "bucket").select("start", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))

    place, rows, shards = F.col("start") + F.col("place"), F.lit(total["rows"]), F.lit(n_shards)
    placed = dealt.select("record.row", place.alias("place"), F.expr(f"(start + place) * {n_shards} div {total['rows'] or 1}").alias("shard"))
    first = F.ceil(F.col("shard") * rows / shards)
    return placed.select("row", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def _sum_before(window: WindowSpec) -> Column:
    return F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def write_shards(shards: DataFrame, path: str) -> None:
    """Write the column ``row`` of all shards to ``path``, a folder ``shard=N`` each, every file in slot order.

    Places are settled first: a task that is repeated after a loss could deal its buckets in another order.
    """
    placed = settle(shards).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.select("shard", "row").write.partitionBy("shard").parquet(path)


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of equal row counts, with size and checksum of each text."""
    dealt = shuffle_into_shards(read_documents(spark, tables_dir).select("doc_id", "text"), 24)
    text = F.coalesce("row.text", F.lit(""))
    return dealt.select(
        "row.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
