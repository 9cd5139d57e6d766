"""Alignment of two tokenizers' tokens over the same texts, and how firmly their ids belong together.

Both tokenizers cut a text into stretches of bytes. Where tokens of both end at the same byte the text can
be cut into groups, and within a group every token of one is linked with every token of the other. Neither
tokenizer reaches from a word into the space after it, so words are aligned once for each block of
documents in which they occur.

How many documents hold a pair of ids linked is counted over the corpus. Pairs are first brought together
by block: only a block's distinct pairs are shuffled, so a pair that stands in every document is sent
once for some thousand of them, and no task gets more than the pairs of a block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, settle, ship_package
from shoprank.llm.vocabulary import blocks, byte_alphabet, space_separated

MARK = "▁"
#: A pair of ids is one number: the first tokenizer's id times this, plus the second one's.
SPAN = 1 << 16
#: Words are aligned this many at a time.
WORDS_AT_ONCE = 20_000
#: How byte-level vocabularies cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Aligned(NamedTuple):
    """Aligned stretches. Their groups follow each other, and so do their links."""

    counts: np.ndarray  # for each stretch: COUNTS
    groups: list[str]  # for each stretch: ids as a1,a2|b1;a3|b2
    sizes: np.ndarray  # for each stretch: how many pairs of ids it links
    pairs: np.ndarray
    times: np.ndarray  # for each pair: how often it is linked


def _distinct(groups: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each of ``n`` groups and how often they occur there, then where each group's begin and how many it has."""
    keys, times = np.unique(groups * SPAN + ids, return_counts=True)
    sizes = np.bincount(keys // SPAN, minlength=n)
    return keys % SPAN, times, np.cumsum(sizes) - sizes, sizes


def align(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, ends: np.ndarray) -> Aligned:
    """Group two tokenizers' tokens of the same bytes.

    ``ends_a`` and ``ends_b`` say after how many bytes each token ends. ``ends`` says so of the stretches that the
    bytes consist of, at each of which tokens of both end.
    """
    after_a, after_b = ({end: k for k, end in enumerate(x.tolist(), 1)} for x in (ends_a, ends_b))
    cuts = sorted(after_a.keys() & after_b.keys())
    to_a, to_b = [after_a[x] for x in cuts], [after_b[x] for x in cuts]
    text_a, text_b = [*map(str, ids_a.tolist())], [*map(str, ids_b.tolist())]
    groups = [",".join(text_a[w:x]) + "|" + ",".join(text_b[y:z]) for w, x, y, z in zip([0, *to_a], to_a, [0, *to_b], to_b)]

    n, last = len(cuts), np.searchsorted(cuts, ends) + 1  # groups up to the end of each stretch
    n_a, n_b = np.diff([0, *to_a]), np.diff([0, *to_b])
    running = np.stack([np.cumsum(x) for x in (n_a, n_b, np.ones(n, np.int64), n_a * n_b)], axis=1)
    counts = np.diff(running[last - 1], axis=0, prepend=0)

    # Every id of a group's one side goes with every id of its other side.
    number = np.arange(n)
    a, times_a, _, sizes_a = _distinct(np.repeat(number, n_a), ids_a, n)
    b, times_b, start_b, sizes_b = _distinct(np.repeat(number, n_b), ids_b, n)
    width = np.repeat(sizes_b, sizes_a)
    at_a = np.repeat(np.arange(len(a)), width)
    at_b = np.repeat(np.repeat(start_b, sizes_a) - (np.cumsum(width) - width), width) + np.arange(width.sum())
    sizes = np.diff(np.cumsum(sizes_a * sizes_b)[last - 1], prepend=0)
    return Aligned(counts, [";".join(groups[x:y]) for x, y in pairwise([0, *last.tolist()])], sizes, a[at_a] * SPAN + b[at_b], times_a[at_a] * times_b[at_b])


class Aligner:
    """Aligns words by a byte-level vocabulary (a) and a SentencePiece model (b), which puts a space before a text."""

    def __init__(self, tokenizer: str, model: bytes):
        import sentencepiece
        import tiktoken

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        alphabet, pieces = byte_alphabet(), range(len(self.b))
        if max(self.a.get_vocab_size(), len(pieces)) > SPAN or any(MARK in self.b.id_to_piece(i).lstrip(MARK) for i in pieces):
            raise ValueError("these tokenizers join words or have too many ids")
        tokens = sorted(self.a.get_vocab().items(), key=lambda x: x[1])
        self.bytes_a = [bytes(alphabet[c] for c in token) for token, _ in tokens]
        # For words in ASCII the same merges by a faster library.
        ranks = {raw: i for i, raw in enumerate(self.bytes_a) if i not in self.a.get_added_tokens_decoder()}
        self.plain = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(MARK, " ").encode() for i in pieces]

    def words(self, words: list[str]) -> tuple[np.ndarray, Aligned]:
        """Align words that begin with a space. First comes whether the tokens spell each word; words that they don't spell are left out."""
        other = iter(self.a.encode_batch_fast([w for w in words if not w.isascii()], add_special_tokens=False))
        ids_a = [self.plain(w) if w.isascii() else next(other).ids for w in words]
        ids_b = self.b.encode([w[1:] for w in words], num_threads=1)
        raw = [w.encode() for w in words]
        spelled = np.array([b"".join([self.bytes_a[i] for i in a]) == w == b"".join([self.bytes_b[i] for i in b]) for w, a, b in zip(raw, ids_a, ids_b, strict=True)], bool)
        ends, sides = np.cumsum([len(w) for w, ok in zip(raw, spelled, strict=True) if ok], dtype=np.int64), []
        for ids, known in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            flat = [i for x, ok in zip(ids, spelled, strict=True) if ok for i in x]
            sides += [np.array(flat, np.int64), np.cumsum([len(known[i]) for i in flat], dtype=np.int64)]
        return spelled, align(*sides, ends)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text: COUNTS and the groups; then for all texts: the number of the text, a pair of ids and how often it is linked."""
        words = space_separated(texts)
        n, groups = len(words.distinct), []
        counts, sizes, bad, pairs, times = np.zeros((n, len(COUNTS)), np.int64), np.zeros(n, np.int64), np.ones(n, bool), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, n, WORDS_AT_ONCE):
            spelled, found = self.words(words.distinct[at : at + WORDS_AT_ONCE].to_pylist())
            here = at + np.flatnonzero(spelled)
            counts[here], sizes[here], bad[here] = found.counts, found.sizes, False
            given = iter(found.groups)
            groups += [next(given) if ok else "" for ok in spelled.tolist()]
            pairs.append(found.pairs)
            times.append(found.times)
        spelled = words.total(bad) == 0
        totals = np.stack([words.total(counts[:, k]) for k in range(len(COUNTS))], axis=1) * spelled[:, None]
        joined = [";".join([groups[k] for k in words.places[a:b]]) if ok else "" for a, b, ok in zip(words.ends[:-1].tolist(), words.ends[1:].tolist(), spelled.tolist())]

        # Spread the distinct words' pairs to where the words stand, then add up those of the same text.
        text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.ends))
        places = words.places[spelled[text]]
        text, firsts, width = text[spelled[text]], np.cumsum(sizes) - sizes, sizes[places]
        at = np.repeat(firsts[places] - (np.cumsum(width) - width), width) + np.arange(width.sum())
        keys = np.concatenate(pairs)[at] | (np.repeat(text, width).astype(np.int64) << 32)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        summed = np.add.reduceat(np.concatenate(times)[at][order], first) if len(keys) else first
        keys = keys[order][first]
        return totals, joined, keys >> 32, (keys & 0xFFFFFFFF).astype(np.uint32), summed


@cache
def aligner(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def align_texts(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Align the tokens of each row's ``text`` with a space before it.

    ``tokenizer`` is the content of a byte-level tokenizer file, ``model`` that of a SentencePiece model. Returns the columns
    of ``docs`` in a struct ``row``, with ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups`` with the ids of both as
    ``a1,a2|b1;a3|b2``; ``pairs`` and ``times``, the distinct pairs of linked ids (32-bit: 65,536 a + b) and how often
    each is linked (64-bit); and ``block``, which rows processed together share. Null and empty texts, and texts that the
    tokens of either don't spell, have no tokens. Repeated rows are aligned each.
    """
    ship_package(docs.sparkSession)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, end in blocks(batch["text"]):
                totals, groups, text, pairs, times = aligner(tokenizer, model).texts(batch["text"][start:end])
                cuts = np.searchsorted(text, np.arange(end - start + 1)).tolist()
                raw = [[x[a:b].tobytes() for a, b in pairwise(cuts)] for x in (pairs, times)]
                columns = [batch["row"][start:end], *map(pa.array, totals.T.copy()), pa.array(groups, pa.string()), *(pa.array(x, pa.binary()) for x in raw)]
                block = pa.array([part << 32 | number] * (end - start), pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, block], ["row", *COUNTS, "groups", "pairs", "times", "block"])
                number += 1

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(aligned, f"row {rows.schema['row'].dataType.simpleString()}, {counts}, groups string, pairs binary, times binary, block long")


def pair_documents(aligned: DataFrame) -> DataFrame:
    """Each block's distinct pairs of linked ids: ``block``, ``pair`` and in how many of its documents they are linked (``documents``)."""

    def counted(block: pa.Table) -> pa.Table:
        pairs, n = np.unique(np.frombuffer(b"".join(block["pairs"].to_pylist()), np.uint32), return_counts=True)
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(pairs), pa.int64()), "pair": pairs.astype(np.int64), "documents": n})

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's rows follow each other, perhaps over several batches.
        held = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            numbers = table["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in pairwise(cuts):
                if held and a < b and held[0]["block"][0].as_py() != numbers[a]:
                    yield from counted(pa.concat_tables(held)).to_batches()
                    held = []
                if a < b:
                    held.append(table[a:b])
        if held:
            yield from counted(pa.concat_tables(held)).to_batches()

    return aligned.select("block", "pairs").mapInArrow(by_block, "block long, pair long, documents long")


def score_links(aligned: DataFrame) -> DataFrame:
    """Judge the links of ``align_texts`` by how many documents of the corpus hold their pair of ids linked.

    Adds ``count_sum``, the sum of these counts over a row's links, and ``n_best``, how many of its links have the
    highest count that their first id has with any other. ``aligned`` is read several times, so it should be stored.
    """
    blocks = settle(pair_documents(aligned))
    counts = settle(blocks.groupBy("pair").agg(F.sum("documents").alias("documents")))
    first = F.shiftright("pair", 16).alias("first")
    highest = counts.groupBy(first).agg(F.max("documents").alias("highest"))
    judged = counts.withColumn("first", first).join(highest, "first").select("pair", F.col("documents").alias("count"), (F.col("documents") == F.col("highest")).alias("best"))
    values = blocks.select("block", "pair").join(judged, "pair")

    def summed(rows: pa.Table, values: pa.Table) -> pa.Table:
        order = np.argsort(values["pair"].to_numpy())
        known, count, best = (values[c].to_numpy()[order] for c in ("pair", "count", "best"))
        sums, bests = [], []
        for pairs, times in zip(rows["pairs"].to_pylist(), rows["times"].to_pylist()):
            at, n = np.searchsorted(known, np.frombuffer(pairs, np.uint32)), np.frombuffer(times, np.int64)
            sums.append(int(n @ count[at]) if len(n) else 0)
            bests.append(int(n @ best[at]) if len(n) else 0)
        return rows.drop_columns(["pairs", "times", "block"]).append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(summed, f"{schema}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How every document's tokens align between the byte-level and the piece vocabulary, with a digest of the groups."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    tokenizer = Path(tokenizer_path or f"{folder}/byte_bpe_50k.json").read_text(encoding="utf-8")
    aligned = align_texts(read_documents(spark, tables_dir).select("doc_id", "text"), tokenizer, Path(model_path or f"{folder}/piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    small = aligned.select(F.col("row.doc_id").alias("doc_id"), *COUNTS, digest.alias("groups_sha256"), "pairs", "times", "block")
    return score_links(settle(small)).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
