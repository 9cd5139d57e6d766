"""Profiles of logs and signal tables: value frequencies, distinct counts, per-column
completeness, pairwise correlations and binned pair counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value, highest first, ties by value."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(col).asc())
    )


def distinct_count(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exactly one row: the number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(col).alias(name))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): stored type, row count and non-null count.

    Each table is scanned once: a single aggregate counts rows and the non-null values of
    every column, then the counts are unpivoted into rows.
    """
    parts = []
    for table_name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                    F.col(f"_nn{i}").alias("non_null"),
                )
                for i, (c, t) in enumerate(df.dtypes)
            ]
        )
        parts.append(
            counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(entries))
            .select("table_name", "column_name", "data_type", "row_count", "non_null")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def signal_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (diagonal included).

    NULL when either column has zero variance or there are fewer than two rows; each
    unordered pair is computed once and mirrored, and the diagonal is exactly 1.
    """
    aggs = [F.stddev_samp(c).alias(f"_sd{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"_cv{i}_{j}") for i, j in pairs]
    stats = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                corr = F.when(F.col(f"_sd{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                corr = F.when(
                    (F.col(f"_sd{i}") > 0) & (F.col(f"_sd{j}") > 0),
                    F.col(f"_cv{lo}_{hi}") / (F.col(f"_sd{i}") * F.col(f"_sd{j}")),
                )
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*entries)))


def pair_histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts of rows per (bin_a, bin_b) for every pair of scaled columns, ``a`` not later than
    ``b`` in ``cols``; ``bin(x) = min(floor(x * bins) + 1, bins)``. Empty cells are absent."""

    def bin_of(c: str):
        return F.least(F.floor(F.col(c) * bins) + 1, F.lit(bins)).cast("int")

    cells = [
        F.struct(
            F.lit(a).alias("signal_a"), F.lit(b).alias("signal_b"),
            bin_of(a).alias("bin_a"), bin_of(b).alias("bin_b"),
        )
        for i, a in enumerate(cols)
        for b in cols[i:]
    ]
    exploded = df.select(F.inline(F.array(*cells)))
    return (
        exploded.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy("signal_a", "signal_b", "bin_a", "bin_b")
        .agg(F.count(F.lit(1)).alias("brands"))
    )
