"""Near-duplicate documents by SimHash and meet-in-the-middle hashing.

Two fingerprints that differ in up to three bits have a value between them that is within one bit
of one and two bits of the other. Every fingerprint emits such values, equal values meet in a
shuffle, and meeting fingerprints are linked, so no pair beyond the distance is ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.components import connected_components
from shoprank.llm.corpus import read_documents, settle, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
#: What a fingerprint is changed by: nothing or one bit, and two bits.
ONE_BIT = np.concatenate([np.zeros(1, np.uint64), _BITS])
TWO_BITS = np.array([a | b for a, b in combinations(_BITS, 2)])
CHANGES = np.concatenate([ONE_BIT, TWO_BITS])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed integer; 0 without words."""
    import xxhash

    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip([0, *ends], last)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All values within one bit of a fingerprint, and those with two of its set bits cleared.

    Where two fingerprints differ in three bits, one of them has at least two of these bits set. With
    both cleared it is one bit away from the other. So half of the two-bit values are enough.
    """
    for batch in batches:
        for at in range(0, len(batch), 500):
            prints = batch["print"].slice(at, 500).to_numpy().view(np.uint64)[:, None]
            wanted = np.concatenate([np.ones((len(prints), len(ONE_BIT)), bool), prints & TWO_BITS == TWO_BITS], axis=1)
            change = np.nonzero(wanted)[1].astype(np.int16)
            yield pa.RecordBatch.from_arrays([pa.array((prints ^ CHANGES)[wanted].view(np.int64)), pa.array(change)], ["value", "change"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link all fingerprints at a value to its first, if that is one within one bit.

    Rows come sorted by value and change. All others are then within three bits of the first, and links
    to it alone keep a group connected. Only the first row of the last value is carried on.
    """
    value, first = np.zeros(1, np.int64), np.full(1, len(CHANGES) - 1)
    for batch in batches:
        value = np.concatenate([value[-1:], batch["value"].to_numpy()])
        change = np.concatenate([first[-1:], batch["change"].to_numpy()])
        starts = np.concatenate([[True], value[1:] != value[:-1]])
        first = change[np.maximum.accumulate(np.where(starts, np.arange(len(value)), 0))]
        linked = ~starts & (first < len(ONE_BIT))
        at = value[linked].view(np.uint64)
        pairs = np.unique(np.stack([at ^ CHANGES[change[linked]], at ^ CHANGES[first[linked]]], axis=1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints (``print``, each once) at up to three different bits.

    Not every pair has a link of its own, but linked fingerprints are always that close, and any two
    that are that close are connected by links.
    """
    values = prints.select("print").mapInArrow(_emit, "value long, change short")
    return values.repartition("value").sortWithinPartitions("value", "change").mapInArrow(_meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (``xxhash64`` of the text), ``print`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, null if all are null. Null
    texts and texts without words have fingerprint 0, which is linked like any other.
    """
    ship_package(docs.sparkSession)

    def prints_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    print_of = F.pandas_udf(prints_of, "long")
    rows = settle(docs.select("doc_id", F.xxhash64("text").alias("text_key"), print_of(F.coalesce("text", F.lit(""))).alias("print")))
    nodes = settle(rows.groupBy("print").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(similar_fingerprints(nodes)).withColumnRenamed("node", "print")
    rooted = settle(nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    named = settle(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")))
    groups = settle(rooted.join(named, "root").select("print", "component_id"))
    return rows.join(groups, "print")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay only if their whole group has none, and then one of them does.
    """
    found = near_duplicates(docs, shingle_words)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("print")).alias("unnamed")).agg(F.min(order).alias("least"))
    kept = kept.select(F.col("least.doc_id").alias("of"), F.col("least.text_key").alias("text_key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    matching = rows.join(kept.withColumnRenamed("text_key", "of_key"), F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), "left_semi")
    return matching.dropDuplicates(["id", "text_key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates that it belongs to."""
    found = near_duplicates(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
