"""Packing of tokenised documents into sequences with a controlled mixture of sources.

Each source is a queue of tokens. A deficit round-robin serves the queues: a queue earns its share
of every window, gets whole tokens, and carries the rest to the next window. What a queue has got
after any number of windows follows directly from its share, so a task can place its documents
without knowing the windows before them, and deficits carry across partitions as well.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, settle, ship_package
from shoprank.llm.vocabulary import IdTable, blank_separated, blocks

SEQUENCE_TOKENS = 4096
END_ID = 2
#: A source with a smaller share of the tokens has no queue of its own but shares the last one.
LEAST_SHARE = 1 / 256
#: In a shared queue the sources take turns after at most this part of a window.
TURN = 1 / 16
#: Shares are counted in these parts.
PARTS = 1 << 16
MAX_BROADCAST_ROWS = 200_000
#: Words are looked up for texts of so many bytes together.
LOOKED_UP_BYTES = 16_000_000


class Rounds:
    """Who gets which tokens of each window. Tokens are counted per queue from its start.

    ``totals`` are the queues' tokens, ``shares`` their targets. A queue that runs out leaves its share to
    the others in proportion, so all windows but the last are full. The run of windows between two
    such events is a phase: its start, what each queue had then, and the running sums of shares.
    """

    def __init__(self, totals: list[int], shares: list[float], window: int = SEQUENCE_TOKENS):
        self.phases, left, self.windows = [], list(totals), 0
        while sum(left):
            live = [max(1, round(PARTS * s)) if n else 0 for s, n in zip(shares, left, strict=True)]
            edges, unit = [window * x for x in accumulate(live)], sum(live)
            # Rounding gives a queue at most one token above its share.
            n = min((have - 1) * unit // (window * x) for have, x in zip(left, live, strict=True) if x)
            if n < 1:
                n, unit, room, got = 1, 1, min(window, sum(left)), [0] * len(left)
                while room:  # each turn fills the window or empties a queue
                    live = [x if have > g else 0 for x, have, g in zip(live, left, got, strict=True)]
                    turn = [min(have - g, max(1, room * x // sum(live))) if x else 0 for x, have, g in zip(live, left, got, strict=True)]
                    for k, x in enumerate(turn):
                        got[k] += min(x, room)
                        room -= min(x, room)
                edges = list(accumulate(got))
            had = [t - have for t, have in zip(totals, left, strict=True)]
            self.phases.append((self.windows, had, [0, *edges], unit))
            self.windows += n
            left = [t - self.served(k, self.windows) for k, t in enumerate(totals)]

    def _phase(self, window: int) -> tuple[int, list[int], list[int], int]:
        return self.phases[max(0, bisect_right(self.phases, window - 1, key=lambda p: p[0]) - 1)]

    def served(self, queue: int, window: int) -> int:
        """Tokens that the queue has given before this window."""
        start, had, edges, unit = self._phase(window)
        n = window - start
        return had[queue] + n * edges[queue + 1] // unit - n * edges[queue] // unit

    def offset(self, queue: int, window: int) -> int:
        """Where the queue's tokens start in the window."""
        start, _, edges, unit = self._phase(window + 1)
        n = window - start
        return (n + 1) * edges[queue] // unit - n * edges[queue] // unit

    def pieces(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut a stretch of a queue into (tokens before, tokens, window, offset in the window)."""
        done = 0
        window = bisect_right(range(self.windows + 1), start, key=lambda w: self.served(queue, w)) - 1
        while done < length:
            first, end = self.served(queue, window), self.served(queue, window + 1)
            if size := min(end - start, length) - done:
                yield done, size, window, self.offset(queue, window) + start + done - first
                done += size
            window += 1


@cache
def word_coder(tokenizer: str, dtype: str) -> IdTable:
    """A table of words and their ids. Only for tokenizers that split at blanks and drop them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)

    def code(words: list[str]) -> list[list[int]]:
        return [x.ids for x in model.encode_batch_fast(words, add_special_tokens=False)]

    if code(["ab cd\ne"]) != [sum(code(["ab", "cd", "e"]), [])]:
        raise ValueError("this tokenizer keeps blanks, so its texts can't be cut into words")
    return IdTable(code, dtype)


def text_ids(texts: pa.Array, table: IdTable) -> Iterator[tuple[int, int, pa.Array]]:
    """The ids of each text as bytes, an end id last, for some texts at a time: from one place to another.

    Words are looked up for many texts together, but their ids take more room and are joined for fewer.
    """
    for first, end in blocks(texts, LOOKED_UP_BYTES):
        several = texts.slice(first, end - first)
        words = blank_separated(several)
        places = table.find(words.distinct)
        for a, b in blocks(several):
            cuts = words.ends[a : b + 1]
            ids, cuts = table.join(places[words.places[cuts[0] : cuts[-1]]], cuts - cuts[0])
            ids = np.insert(ids, cuts[1:], END_ID)
            offsets = ((cuts + np.arange(len(cuts))) * ids.itemsize).astype(np.int32)
            yield first + a, first + b, pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def _tokenised(tokenizer: str, dtype: str) -> Callable:
    """Adds each document's ids, and how many tokens its source has earlier in the same partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, tokens = word_coder(tokenizer, dtype), TaskContext.get().partitionId(), Counter()
        for batch, ids in ((whole.slice(a, b - a), ids) for whole in batches for a, b, ids in text_ids(whole["text"], table)):
            before = []
            sizes = np.diff(np.frombuffer(ids.buffers()[1], np.int32)) // np.dtype(dtype).itemsize
            for source, n in zip(batch["source"].to_pylist(), sizes.tolist(), strict=True):
                before.append(tokens[source])
                tokens[source] += n
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()), ids],
                ["doc_id", "source", "part", "before", "ids"],
            )

    return run


def _taking_turns(placed: DataFrame, width: int, stretch: int) -> DataFrame:
    """Put documents of many sources into one queue, in which each source advances at its ``rate``.

    Documents are cut into stretches, which are ordered by their source's progress. A source starts at a
    phase of its own within its stretches, so that sources of a single one are spread over the queue as well.
    Sources that are ``late`` come after all others.
    """
    cut = F.expr(f"transform(sequence(0L, doc_tokens - 1, {stretch}L), s -> struct(s as skip, substring(ids, cast(s * {width} + 1 as int), {stretch * width}) as ids))")
    cuts = placed.select("doc_id", "source", "queue", "start", "doc_tokens", "rate", "late", F.explode(cut).alias("cut"))
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    begin, size = F.col("start") + F.col("cut.skip"), F.octet_length("cut.ids") / width
    turns = cuts.select("late", ((begin + phase * size) / F.col("rate")).alias("turn"), "source", begin.alias("begin"), "doc_id", "queue", "cut.skip", "doc_tokens", "cut.ids")
    order = ["late", "turn", "source", "begin"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = done + np.cumsum([len(x) // width for x in batch["ids"].to_pylist()], dtype=np.int64)
            starts = np.concatenate([[done], ends])[:-1].astype(np.int64)
            done = int(ends[-1]) if len(ends) else done
            columns = [batch[c] for c in ("doc_id", "queue", "skip", "doc_tokens", "ids")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([run] * len(batch), pa.int32()), pa.array(starts)], ["doc_id", "queue", "skip", "doc_tokens", "ids", "run", "within"])

    schema = "doc_id long, queue int, skip long, doc_tokens long, ids binary, run int, within long"
    ordered = settle(turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(counted, schema))
    runs = ordered.groupBy("run").agg((F.sum(F.octet_length("ids")) / width).cast("long").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(runs.select("run", before.alias("run_start")))
    return ordered.join(starts, "run").select("doc_id", "queue", (F.col("run_start") + F.col("within")).alias("start"), "skip", "doc_tokens", "ids")


def pack_mixture(docs: DataFrame, tokenizer: str, targets: dict[str, float] | None = None, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``, ``source``) into windows of the same mixture of sources.

    ``tokenizer`` is the content of a tokenizer file. ``targets`` gives sources their share of each window,
    as long as they last; without it the share in the corpus is the target. Sources that are not named,
    or have less than 1/256, share one queue, in which they take turns: those named by their targets, then the
    others by their tokens. A null source counts as an empty name, a null text as
    an empty text, of which only the end id is packed. Repeated rows are packed as often as they occur.

    Returns a row for each piece: ``doc_id``, ``start``, ``length``, ``ids`` (unsigned 32-bit, little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    from tokenizers import Tokenizer

    ship_package(docs.sparkSession)
    dtype = "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    width = np.dtype(dtype).itemsize
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("source"))
    rows = settle(texts.mapInArrow(_tokenised(tokenizer, dtype), "doc_id long, source string, part int, before long, ids binary"))

    counts = settle(rows.groupBy("source", "part").agg((F.sum(F.octet_length("ids")) / width).cast("long").alias("tokens")))
    total = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    by_source = counts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    if targets is None:  # fewer than 256 rows can pass
        own = {r["source"]: r["tokens"] / total for r in by_source.where(F.col("tokens") >= total * LEAST_SHARE).collect()}
    else:
        own = {s: x / sum(targets.values()) for s, x in targets.items() if x >= LEAST_SHARE * sum(targets.values())}
    names = sorted(own, key=own.get, reverse=True)
    rest = max(0.0, 1 - sum(own.values()))
    shares = [own[s] for s in names] + [rest] * (rest >= LEAST_SHARE or not names)
    if len(shares) == len(names):
        shares[-1] += rest
    queue = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in zip(names, range(len(names)), strict=True) for x in pair]), "source"), F.lit(len(shares) - 1)) if names else F.lit(0)

    counts = counts.withColumn("queue", queue)
    queues = counts.groupBy("queue").agg(F.sum("tokens").alias("tokens"), F.min("source") != F.max("source")).collect()
    rounds = Rounds([{r[0]: r[1] for r in queues}.get(k, 0) for k in range(len(shares))], shares, window)
    source = Window.partitionBy("source")
    earlier = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("source", "part", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"), F.sum("tokens").over(source).cast("double").alias("rate"))
    if targets is None:
        starts = starts.withColumn("late", F.lit(False))
    else:
        named = docs.sparkSession.createDataFrame([(s, float(x)) for s, x in targets.items() if x > 0], "source string, target double")
        starts = starts.join(named, "source", "left").withColumns({"rate": F.coalesce("target", "rate"), "late": F.col("target").isNull()}).drop("target")
    starts = settle(starts)
    if starts.count() <= MAX_BROADCAST_ROWS:
        starts = F.broadcast(starts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for doc_id, number, start, skip, tokens, raw in batch.iloc[at : at + 500].itertuples(index=False):
                    ids = np.frombuffer(raw, dtype).astype("<u4").tobytes()
                    out += [(doc_id, skip + a, n, ids[4 * a : 4 * (a + n)], tokens, w, o) for a, n, w, o in rounds.pieces(number, start, len(ids) // 4)]
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})

    tokens = (F.octet_length("ids") / width).cast("long")
    placed = rows.join(starts, ["source", "part"]).withColumns({"start": F.col("first") + F.col("before"), "skip": F.lit(0).cast("long"), "doc_tokens": tokens})
    columns = ["doc_id", "queue", "start", "skip", "doc_tokens", "ids"]
    shared = [r[0] for r in queues if r[2]]  # the last queue or none
    if shared:
        mixed = _taking_turns(placed.where(F.col("queue") == shared[0]), width, max(1, int(window * TURN)))
        placed = placed.where(F.col("queue") != shared[0]).select(columns).unionByName(mixed)
    return placed.select(columns).mapInPandas(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of ``docs`` by the word vocabulary, with their ids."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_mixture(docs, file.read())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, each with the corpus's mixture of sources.

    A checksum stands in place of the ids.
    """
    pieces = packed_documents(read_documents(spark, tables_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
