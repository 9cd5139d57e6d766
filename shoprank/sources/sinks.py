"""Sinks: replaced tables, the ranked score file, all-text serving rows and keyed upserts.

A keyed serving table is a folder of numbered snapshots. An upsert reads the newest complete
snapshot, keeps its rows whose key is absent from the new rows, adds the new rows and writes
the next snapshot; a snapshot counts only once Spark has written its ``_SUCCESS`` marker, so
a job that dies mid-write leaves the previous snapshot current and a rerun is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "snapshot="


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_ranked_csv(scores: DataFrame, path: str, score_col: str, key: str) -> None:
    """Headed CSV folder sorted by score (highest first, NULLs last), ties by key; replaces
    the previous output. The sort is a range shuffle, so part files are in rank order."""
    ranked = scores.orderBy(F.col(score_col).desc_nulls_last(), F.col(key).asc())
    ranked.write.mode("overwrite").option("header", True).csv(path)


def read_ranked_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def as_text_6(col) -> F.Column:
    """Plain decimal text rounded half away from zero to 6 places ('0.577500'); NULL stays NULL."""
    return F.col(col).cast("decimal(38,6)").cast("string") if isinstance(col, str) else col.cast("decimal(38,6)").cast("string")


def serving_rows(scores: DataFrame, key: str, numeric_cols: Sequence[str]) -> DataFrame:
    """All-text serving rows: the key as decimal digits or text, each number with 6 decimals."""
    return scores.select(F.col(key).cast("string").alias(key), *[as_text_6(c).alias(c) for c in numeric_cols])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and name[len(SNAPSHOT_PREFIX):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(found)


def read_keyed_table(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot of a keyed table, or None when there is none."""
    versions = _snapshots(spark, table)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table.rstrip('/')}/{SNAPSHOT_PREFIX}{versions[-1]}")


def _write_snapshot(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    versions = _snapshots(spark, table)
    nxt = (versions[-1] + 1) if versions else 0
    path = f"{table.rstrip('/')}/{SNAPSHOT_PREFIX}{nxt}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def overwrite_keyed_table(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the whole content of the keyed table (a new snapshot)."""
    return _write_snapshot(spark, rows, table)


def merge_by_key(old: DataFrame | None, new: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``new``, plus rows of ``old`` whose key is absent from ``new``."""
    if old is None:
        return new
    keys = [key] if isinstance(key, str) else list(key)
    kept = old.select(*new.columns).join(new.select(*keys), keys, "left_anti")
    return kept.unionByName(new)


def upsert_by_key(spark: SparkSession, rows: DataFrame, table: str, key: str | Sequence[str]) -> DataFrame:
    """Insert-or-replace ``rows`` by key into the keyed table and return its new content.

    Upserting the same rows again yields the same content.
    """
    merged = merge_by_key(read_keyed_table(spark, table, rows.schema), rows, key)
    return _write_snapshot(spark, merged, table)
