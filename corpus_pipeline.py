"""A corpus from raw documents to packed training sequences, in stages.

Each stage takes all that the one before it kept. Its result is written as Parquet and read again, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm import language_id, line_dedup, packing, personal_data, simhash
from shoprank.session import checkpoint_dir

#: A text whose words agree less than this on a language is rejected.
LEAST_AGREEMENT = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach. If none is labelled, all stay."""
    tagger = language_id.fit_tagger(docs)
    if not tagger.languages:
        return docs
    found = language_id.identify(docs, tagger)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_AGREEMENT)).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a later one repeats."""
    kept = line_dedup.drop_repeated_lines(docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    return _with_text(docs, kept.select("row", text.alias("new_text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.packed_documents(docs)


def _with_text(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the struct ``row``, with ``new_text`` for the text."""
    return rows.select(*[F.col("new_text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


STAGES = [
    ("language", keep_identified),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; their results stay under the checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
