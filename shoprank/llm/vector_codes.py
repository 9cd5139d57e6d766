"""Compression of vectors to short codes by product quantisation, in whole numbers.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in a codebook for
its position. Codebooks are refined in rounds, after each of which nearly all parts keep their entry. To
see that without measuring all entries again, each part keeps how far away its second nearest entry was
and the round in which that was measured. Since the codebooks of all rounds are retained, it is known how
far every other entry has moved from then to now. This net way is at most the sum of its steps, so
the bound stays tight over several rounds. Only parts whose bound fails are measured against all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.corpus import settle

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Larger components would let squared distances overflow; vectors that have them count as not finite.
LARGEST = float(1 << 17)
#: Vectors compared with all entries at once.
ROWS_AT_ONCE = 1024


def whole_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``row``, the other columns of ``vectors``, and ``whole``: the components of ``embedding`` in 1/256, rounded down.

    Vectors are left out if they are null or hold null or non-finite components, or ones beyond 131,072. So are those
    whose length is no multiple of ``parts``, or differs from that of the first vector by ``vec_id`` that can be used.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))  # NaN is larger
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    size = F.size("embedding")
    kept = vectors.where(F.col("embedding").isNotNull() & (size > 0) & (size % parts == 0)).where(usable)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(size.alias("n")).first()
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]).alias("row")
    return kept.where(size == (first["n"] if first else 0)).select(row, whole.alias("whole"))


def first_codebooks(whole: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ``vec_id``: position, entry, component. Repeated ids are taken by their components."""
    rows = whole.orderBy(F.col("row.vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    return np.array([r["whole"] for r in rows], np.int64).reshape(len(rows), parts, len(rows[0]["whole"]) // parts if rows else 0).transpose(1, 0, 2)


def _measure(points: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lowest of equally near ones, its squared distance, and the distance of the second nearest."""
    squares = ((points[:, None, :] - codebook[None]) ** 2).sum(axis=2)
    nearest, rows = squares.argmin(axis=1), np.arange(len(points))
    found = squares[rows, nearest]
    squares[rows, nearest] = np.iinfo(np.int64).max
    return nearest, found, np.sqrt(squares.min(axis=1))


def furthest_moves(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each entry, how far the one of the others that moved most has moved between two states of a codebook."""
    moved = np.sqrt(((now - then) ** 2).sum(axis=1))
    order = np.argsort(moved)
    others = np.full(len(moved), moved[order[-1]])
    others[order[-1]] = moved[order[-2]] if len(moved) > 1 else 0
    return others


class Assigner:
    """Finds each part's entry in the latest of the codebooks."""

    def __init__(self, history: list[np.ndarray]):
        self.history, self.now = history, len(history) - 1
        self.moves = [[furthest_moves(a, b) for a, b in zip(then, history[-1], strict=True)] for then in history]
        self.measured = 0

    def assign(self, points: np.ndarray, entries: np.ndarray, second: np.ndarray, stamps: np.ndarray) -> np.ndarray:
        """Update ``entries``, ``second`` and ``stamps`` (row, part) in place; returns the squared distances. The first codebooks know no bounds."""
        squares = np.zeros(entries.shape, np.int64)
        for part, codebook in enumerate(self.history[-1]):
            mine, at = points[:, part], entries[:, part]
            squares[:, part] = ((mine - codebook[at]) ** 2).sum(axis=1)
            again = np.ones(len(points), bool)
            if self.now:
                moves = np.stack([m[part] for m in self.moves])[stamps[:, part], at]
                # Strictly nearer than any other entry can be; the margin is for rounding.
                again = np.sqrt(squares[:, part]) * (1 + 1e-9) + 1e-6 >= second[:, part] - moves
            rows = np.flatnonzero(again)
            self.measured += len(rows)
            for k in range(0, len(rows), ROWS_AT_ONCE):
                r = rows[k : k + ROWS_AT_ONCE]
                entries[r, part], squares[r, part], second[r, part] = _measure(mine[r], codebook)
                stamps[r, part] = self.now
        return squares


def _assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Assign the rows of ``whole_vectors`` (for the first codebooks) or of an earlier assignment."""
    parts, first = len(history[0]), len(history) == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = Assigner(history)
        for batch in batches:
            n = len(batch)
            if not n:
                continue

            def column(name: str, kind: type) -> np.ndarray:
                return np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(n, parts).copy()

            if first:
                points = batch["whole"].flatten().to_numpy().astype(np.int32)
                entries, second, stamps = np.zeros((n, parts), np.uint16), np.zeros((n, parts)), np.zeros((n, parts), np.uint8)
            else:
                points = np.frombuffer(b"".join(batch["parts"].to_pylist()), np.int32)
                entries, second, stamps = column("entries", np.uint16), column("second", np.float64), column("stamps", np.uint8)
            squares = assigner.assign(points.reshape(n, parts, -1).astype(np.int64), entries, second, stamps)
            raw = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (points.reshape(n, -1), entries, second, stamps)]
            yield pa.RecordBatch.from_arrays([batch["row"], *raw, pa.array(squares.sum(axis=1))], ["row", "parts", "entries", "second", "stamps", "error"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, parts binary, entries binary, second binary, stamps binary, error long")


def _moved(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them. Unused entries stay."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            points = np.frombuffer(b"".join(batch["parts"].to_pylist()), np.int32).reshape(-1, width)
            chosen = np.frombuffer(b"".join(batch["entries"].to_pylist()), np.uint16).reshape(-1, parts)
            cells = (chosen + np.arange(parts) * entries).ravel()
            counts += np.bincount(cells, minlength=len(counts))
            np.add.at(sums, cells, points)
        used = np.flatnonzero(counts)
        cells = np.repeat(used * width, width) + np.tile(np.arange(width), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], ["cell", "total", "n"])

    found = codebooks.copy().ravel()  # one row comes back for each number in the codebooks
    for r in assigned.select("parts", "entries").mapInArrow(summed, "cell long, total long, n long").groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        found[r["cell"]] = r["total"] // r["n"]
    return found.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of the column ``embedding``, and the codebooks: part, entry, component in 1/256.

    Returns the other columns of ``vectors`` in a struct ``row``, with ``entries`` (the number of each part's entry, 16-bit) and
    ``error``, the squared distance between a vector and what its code stands for. ``whole_vectors`` says which vectors are left out.
    With fewer vectors than entries the codebooks are shorter; repeated rows are coded each.
    """
    whole = whole_vectors(vectors, parts)
    history = [first_codebooks(whole, parts, entries)]
    if not history[0].size:
        return whole.select("row", F.lit(b"").alias("entries"), F.lit(0).cast("long").alias("error")), history[0]
    assigned = settle(_assigned(whole, history))
    for k in range(rounds):
        history.append(_moved(assigned, history[-1]))
        assigned = _assigned(assigned, history)
        assigned = settle(assigned if k + 1 < rounds else assigned.select("row", "entries", "error"))
    return assigned.select("row", "entries", "error"), history[-1]


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every usable vector as hexadecimal text, its error and that of all vectors with its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, codebooks = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Each entry takes two bytes, of which the first holds the number.
    code = F.lower(F.regexp_replace(F.hex("entries"), "(..)..", "$1"))
    rows = coded.select("row.vec_id", "row.label", code.alias("code"), "error")
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = rows.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
