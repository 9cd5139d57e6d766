"""Min-max scaling over all rows of a table.

The per-column minimum and maximum come from one global aggregate: a single row, so
broadcasting it is bounded by construction and no unpartitioned window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each of ``cols`` by ``(x - min) / (max - min)``; NULL when max equals min."""
    stats = df.agg(
        *[F.min(c).cast("double").alias(f"_min_{c}") for c in cols],
        *[F.max(c).cast("double").alias(f"_max_{c}") for c in cols],
    )
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in df.columns:
        if c in cols:
            lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
            out.append(F.when(hi > lo, (F.col(c).cast("double") - lo) / (hi - lo)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(cols))
