"""Distinct words of many texts, and the bytes behind the entries of tokenizer vocabularies."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together until they hold so many bytes, which bounds what a task keeps of them.
BLOCK_BYTES = 4_000_000


class Words(NamedTuple):
    """Texts as places in a list of distinct words. Text ``i`` has those from ``ends[i]`` to ``ends[i + 1]``."""

    distinct: pa.Array
    places: np.ndarray
    ends: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of each distinct word over the words of each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values[self.places], dtype=np.int64)])[self.ends])


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for themselves, the rest follow from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array of texts into stretches of about ``size`` bytes, as pairs of start and end. A longer text is alone in its stretch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, end
        start = end


def blank_separated(texts: pa.Array) -> Words:
    """The words of texts, split at ASCII blanks. Nulls have none. Texts that begin or end with a blank get an empty word there."""
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    coded = split.flatten().dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py())


def space_separated(texts: pa.Array) -> Words:
    """Texts with a space put before them, cut before each single space between two characters that are not blanks.

    Neither a null text nor an empty one has any part. Next to characters outside ASCII that may be blanks no cut is made.
    """
    filled = pc.fill_null(texts, "")
    raw = pc.binary_join_element_wise(pc.if_else(pc.equal(filled, ""), "", " "), filled, "").cast(pa.large_binary())
    _, offsets, data = raw.buffers()
    ends = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(data, np.uint8)[: ends[-1]] if data and ends[-1] else np.zeros(0, np.uint8)
    padded = np.concatenate([np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)])
    third, second, previous, here, following = padded[:-4], padded[1:-3], padded[2:-2], padded[3:-1], padded[4:]
    lead = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)  # first bytes of all blanks outside ASCII
    after = (previous > 32) & ~((previous > 127) & (np.isin(second, lead[:1]) | np.isin(third, lead[1:])))
    cuts = (here == 32) & after & (following > 32) & ~np.isin(following, lead)
    cuts[ends[:-1][ends[:-1] < ends[1:]] - ends[0]] = True
    starts = np.flatnonzero(cuts)
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    return Words(coded.dictionary.cast(pa.large_string()), coded.indices.to_numpy(), np.searchsorted(starts, ends - ends[0]))


class IdTable:
    """Token ids of distinct words, each word encoded once while it stays in the table.

    A Python worker keeps its table from one task to the next, as Arrow and NumPy arrays. Past ``limit``
    bytes it starts anew, so that it never holds more than the limit or the words of one call.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], dtype: str, limit: int = 40_000_000):
        self.encode, self.dtype, self.limit = encode, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.large_string()), np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def find(self, distinct: pa.Array) -> np.ndarray:
        """The places of distinct words in the table, until the next call. Looking up takes time for every word in the table."""
        found = pc.index_in(distinct, self.words)
        places, missing = found.fill_null(0).to_numpy().copy(), found.is_null()
        if found.null_count:
            new = distinct.filter(missing)
            if self.words.nbytes + self.ids.nbytes + self.ends.nbytes + new.nbytes > self.limit:
                self._clear()
                new, missing = distinct, pa.array(np.ones(len(distinct), bool))
            places[missing.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
            ids = self.encode(new.to_pylist())
            self.words = pa.concat_arrays([self.words, new])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, ids)])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), self.dtype)])
        return places

    def join(self, places: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and where each text's begin and end, given those of its words."""
        sizes = np.diff(self.ends)[places]
        ends = np.cumsum(sizes)
        chosen = np.repeat(self.ends[places] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.ids[chosen], np.append(0, ends)[cuts]
