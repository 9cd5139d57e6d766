"""Token counts of texts by a transducer compiled from a tokenizer's merges.

Byte-pair merging takes a word as a whole, but which tokens it ends up with can be told byte by byte: the
last token of each beginning of a word is the longest one that merging would leave beside the token
before it. What a next byte changes depends only on the last bytes that a longer token could still take
in, so beginnings that agree on these share a state. Each transition carries the number of tokens that
its byte adds, which is negative where a byte joins earlier ones into a single token.

Every word starts in the first state and returns there. A stretch of text between two blanks therefore
maps the first state to itself with one number, and maps of stretches compose by adding these. A running
sum over a block of texts gives all counts at once, and stretches that repeat are read only once.
States are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, ship_package
from shoprank.llm.vocabulary import blank_separated, blocks, byte_alphabet

LIMIT = 2048
#: Past so many states the transducer is compiled anew, which bounds its memory at about 150 MB.
MOST_STATES = 250_000
#: What a word of this vocabulary is.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
BLANK, LETTER, NUMBER, OTHER = range(4)
#: Added to a byte that ends its word.
LAST = 256
#: Transitions are stored as one number: the next state, then the tokens added, counted from here.
ZERO, SPAN = 128, 256


class CountingTransducer:
    """Counts the tokens of words, given as bytes, for a vocabulary that marks the ends of words."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str = "</w>"):
        alphabet = byte_alphabet()
        self.inner, self.final, self.begun = {}, {}, {b""}
        for token, number in vocabulary.items():
            ends = token.endswith(suffix) and token != suffix
            raw = bytes(alphabet[c] for c in (token.removesuffix(suffix) if ends else token))
            (self.final if ends else self.inner)[raw] = number
            self.begun.update(raw[:k] for k in range(1, len(raw)))
        self.longest = max(map(len, self.inner | self.final))
        self.joined = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in merges}
        self.halves = {joined: pair for pair, joined in self.joined.items()}
        if list(self.joined.values()) != sorted({*self.joined.values()}):
            raise ValueError("tokens must be numbered in the order of their merges")
        self._restart()

    def _restart(self) -> None:
        # A state: the last bytes that a token could still take in, the last token at each place from their
        # start on, and how many tokens fewer each place but the last had.
        first = (b"", (None,), ())
        self.states, self.numbers, self.arcs = [first], {first: 0}, {}

    def _stand_side_by_side(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens beside each other.

        Their merges are undone from the latest to the earliest. If two parts that meet could have been joined
        before the later of them was made, merging would have done so.
        """
        latest = len(self.halves) + len(self.inner) + len(self.final)
        while True:
            if self.joined.get((left, right), latest) < latest:
                return False
            if left > right:
                latest, part = left, self.halves.get(left)
                left = part and part[1]
            else:
                latest, part = right + 1, self.halves.get(right)
                right = part and part[0]
            if part is None:
                return True

    def _compile(self, state: int, symbol: int) -> int:
        """Add the transition from ``state`` by ``symbol``."""
        recent, tokens, fewer = self.states[state]
        known, fewer = self.final if symbol >= LAST else self.inner, (*fewer, 0)
        recent += bytes([symbol % LAST])
        for start in range(len(recent)):
            token, before = known.get(recent[start:]), tokens[start]
            if token is not None and (before is None or self._stand_side_by_side(before, token)):
                break
        added = 1 - fewer[start]
        if symbol >= LAST:
            following = 0
        else:
            cut = next(k for k in range(len(recent) + 1) if recent[k:] in self.begun)
            found = (recent[cut:], (*tokens, token)[cut:], tuple(x + added for x in fewer[cut:]))
            following = self.numbers.setdefault(found, len(self.states))
            if following == len(self.states):
                self.states.append(found)
        arc = self.arcs[state * 2 * LAST + symbol] = following * SPAN + added + ZERO
        return arc

    def count(self, words: list[bytes]) -> list[int]:
        """Number of tokens of each word."""
        found = []
        for word in words:
            if len(self.states) > MOST_STATES:
                self._restart()
            arcs, state, tokens = self.arcs, 0, 0
            if word:
                for byte in word[:-1]:
                    arc = arcs.get(state * 2 * LAST + byte) or self._compile(state, byte)
                    state, tokens = arc // SPAN, tokens + arc % SPAN - ZERO
                arc = arcs.get(state * 2 * LAST + LAST + word[-1]) or self._compile(state, LAST + word[-1])
                tokens += arc % SPAN - ZERO
            found.append(tokens)
        return found


class TokenCounter:
    """Counts the tokens of texts: cuts them into words as the tokenizer does, which the transducer then reads."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, normalizers

        parts, self.splitter = json.loads(tokenizer), Tokenizer.from_str(tokenizer).pre_tokenizer
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        split = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if [x["type"] for x in steps] != NORMALIZERS or split.get("pattern") != {"Regex": PATTERN} or any(x["normalized"] for x in parts["added_tokens"]):
            raise ValueError("this tokenizer cuts texts into words by other rules")
        self.special = [x["content"] for x in parts["added_tokens"]]
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.kinds = np.full(0x110000, 255, np.uint8)
        self.transducer = CountingTransducer(parts["model"]["vocab"], parts["model"]["merges"])

    def _kinds(self, chars: np.ndarray) -> np.ndarray:
        """Whether each character is a blank, a letter, a number or another. The tokenizer itself is asked, once for each."""
        found = self.kinds[chars]
        for c in np.unique(chars[found == 255]).tolist():
            after_letter, after_sign = (len(self.splitter.pre_tokenize_str(x + chr(c))) for x in "a!")
            alone = len(self.splitter.pre_tokenize_str(chr(c)))
            self.kinds[c] = BLANK if not alone else LETTER if after_letter == 1 else OTHER if after_sign == 1 else NUMBER
        return self.kinds[chars]

    def _stretches(self, stretches: list[str]) -> np.ndarray:
        """Tokens of each stretch, none of which holds an ASCII blank."""
        plain = [s if s.isascii() else None for s in stretches]
        other = [k for k, s in enumerate(plain) if s is None]
        for k, s in zip(other, self.normal.normalize_str("\n".join(stretches[k] for k in other)).split("\n") if other else []):
            plain[k] = s
        text = "\n".join(plain).lower() if not other else "\n".join(s.lower() if s.isascii() else s for s in plain)
        chars = np.frombuffer(("\n" + text + "\n\n\n").encode("utf-32-le"), np.uint32)
        kinds = self._kinds(chars)
        starts = np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)])
        # An apostrophe that begins a word may be a contraction, which then is a word of its own.
        marks = np.flatnonzero((chars == ord("'")) & starts)
        one, two = chars[marks + 1], chars[marks + 1] * 65536 + chars[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(two, [ord(a) * 65536 + ord(b) for a, b in ("re", "ve", "ll")]) & ~short
        starts[marks[short | long] + 1] = False
        starts[marks[short] + 2] = True
        starts[marks[long] + 3] = True

        widths = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        places, first = np.concatenate([[0], np.cumsum(widths)]), np.flatnonzero(starts)
        raw = pa.py_buffer(("\n" + text + "\n\n\n").encode())
        words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.append(places[first], places[-1])), raw]).dictionary_encode()
        counts = np.array(self.transducer.count(words.dictionary.to_pylist()), np.int64)[words.indices.to_numpy()]
        counts[kinds[first] == BLANK] = 0
        # Each stretch ends at its line break; what a running sum gains between two of them is its count.
        ends = np.searchsorted(first, np.flatnonzero(chars == ord("\n")))[: len(stretches) + 1]
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])

    def _count_block(self, texts: pa.Array) -> np.ndarray:
        words = blank_separated(texts)
        stretches, extra = words.distinct.to_pylist(), np.zeros(len(words.distinct), np.int64)
        for special in self.special:  # read as single tokens wherever they stand
            for k in np.flatnonzero(pc.match_substring(words.distinct, special).to_numpy(zero_copy_only=False)).tolist():
                extra[k] += stretches[k].count(special)
                stretches[k] = stretches[k].replace(special, " ")
        for k in np.flatnonzero(extra).tolist():
            extra[k] += self._stretches(stretches[k].split(" ")).sum()
            stretches[k] = ""
        return words.total(self._stretches(stretches) + extra)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; nulls have none."""
        return np.concatenate([np.zeros(0, np.int64), *(self._count_block(texts[a:b]) for a, b in blocks(texts))])


@cache
def token_counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of the column ``text`` without encoding it.

    ``tokenizer`` is the content of a tokenizer file. Returns the columns of ``docs`` in a struct ``row``, with
    ``n_tokens``. Null and empty texts have none; repeated rows are counted each.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(token_counter(tokenizer).count(texts))

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), counted("text").alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Size of every document in bytes and tokens of the word vocabulary, and whether it exceeds ``limit`` tokens."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        counted = count_tokens(read_documents(spark, tables_dir).select("doc_id", "text"), file.read())
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return counted.select("row.doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
