"""Spellings of brand names that stand for the same brand."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprank.session import reliable_checkpoint

#: The characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"


def caseless_key(text: Column) -> Column:
    """``text`` without outer white space, case and Unicode form, for comparing only.

    Spark has no Unicode normalisation, and its collations also ignore other differences, so this
    runs in Python. Apply it to distinct texts.
    """
    blanks = WHITE_SPACE

    def fold(texts: pd.Series) -> pd.Series:
        def key(value):
            if value is None:
                return None
            folded = unicodedata.normalize("NFD", value.strip(blanks)).casefold()
            return unicodedata.normalize("NFD", folded)

        return texts.map(key)

    return F.pandas_udf(fold, "string")(text)


def spelling_lookup(brands: DataFrame) -> DataFrame:
    """The most used spelling for each distinct text of the column ``brand``; ties go to the smallest text."""
    uses = brands.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("uses"))
    keyed = reliable_checkpoint(brands.sparkSession, uses.withColumn("key", caseless_key(F.col("brand"))))
    groups = keyed.groupBy("key").agg(
        F.min(F.struct(-F.col("uses"), F.col("brand"))).getField("brand").alias("canonical_brand"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return keyed.join(groups, "key").select("brand", "canonical_brand", "uses", "spellings")
