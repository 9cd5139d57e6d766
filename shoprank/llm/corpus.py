"""What the corpus jobs share: reading the documents and settling intermediate tables."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.session import reliable_checkpoint

#: The bytes that separate words, as a regular-expression class body and as a set of characters.
BLANK_CLASS = r"\x20\x09-\x0D"
BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, once, for several later readers.

    Besides saving work this gives a join two plain shuffled inputs, whose large partitions
    Spark can then split, so a key that holds a third of the rows does not end in one task.
    """
    return reliable_checkpoint(df.sparkSession, df)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    all_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
