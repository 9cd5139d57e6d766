"""Ranks of many rows without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprank.session import reliable_checkpoint


def average_ranks(rows: DataFrame, group: str, value: str, rank: str) -> DataFrame:
    """Add ``rank``, the rank of ``value`` from the least within ``group``; equal values share their average rank.

    Rows are counted by value first. The distinct values are range-partitioned, summed up within each
    partition, and moved by what the partitions before hold, so no task gets a whole group. A NULL
    value has no rank and counts for none; a NULL group has no ranks.
    """
    counts = rows.where(F.col(value).isNotNull() & F.col(group).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id())
    placed = reliable_checkpoint(rows.sparkSession, ranged)

    def before(n: str, window):
        return F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row for each partition and group in it.
    parts = placed.groupBy(group, "_part").agg(F.sum("_n").alias("_size"))
    parts = parts.select(group, "_part", before("_size", Window.partitionBy(group).orderBy("_part")).alias("_start"))
    within = placed.withColumn("_less", before("_n", Window.partitionBy(group, "_part").orderBy(value)))
    ranks = within.join(F.broadcast(parts), [group, "_part"]).select(
        group, value, (F.col("_start") + F.col("_less") + (F.col("_n") + 1) / 2).alias(rank))
    return rows.join(ranks, [group, value], "left")
