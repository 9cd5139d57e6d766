"""Language identification by a linear-chain conditional random field.

Every word of a text gets a label, so passages in other languages are seen as such. Affixes,
character n-grams and a lexicon speak for a word's language, learned transitions for its
neighbours', and the forward-backward algorithm weighs both. A text's language is the one most of
its words are expected to have.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, ship_package
from shoprank.llm.vocabulary import blank_separated, blocks

UNDETERMINED = "und"
FEATURES = 1 << 16
SEQUENCE_WORDS = 100
#: Longer texts are labelled in passages of so many words, side by side.
PASSAGE_WORDS = 256
#: Each passage is read with so many words before and after it, so that labels at its ends have their neighbours.
MARGIN_WORDS = 32
#: So many passages are labelled at once.
BATCH_PASSAGES = 1_000
#: Texts with so many bytes are labelled together.
BATCH_BYTES = 2_000_000


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


class Tagger(NamedTuple):
    languages: list[str]
    lexicon: dict[str, int]  # common words and their features
    weights: np.ndarray  # a row for each hashed feature, a column for each language
    transitions: np.ndarray  # from, to


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features, and for each the position of its word.

    They are the byte n-grams of a word with its ends marked, of two, three and (as affixes) five bytes,
    and the word itself if it is a common one. Words without letters have none.
    """
    marked = [f"<{w}>".lower().encode() if has_letter(w) else b"" for w in words]
    sizes = np.array([*map(len, marked)])
    text = np.frombuffer(b"".join(marked) + bytes(4), np.uint8).astype(np.uint32)
    n = len(text) - 4
    owner, ends = np.repeat(np.arange(len(words)), sizes), np.repeat(np.cumsum(sizes), sizes)
    left, start = ends - np.arange(n), sizes[owner]
    two = text[:n] << 8 | text[1 : n + 1]
    three = two << 8 | text[2 : n + 2]
    five = three * np.uint32(40503) + (text[3 : n + 3] << 8 | text[4 : n + 4])
    affix = (left >= 5) & ((left == start) | (left == 5))
    found = [(two, left >= 2), (three + np.uint32(1 << 24), left >= 3), (five + np.uint32(2 << 24), affix)]
    hashed = np.concatenate([h[wanted] for h, wanted in found]) * np.uint32(2654435761) >> np.uint32(16)
    common = [(lexicon[w], i) for i, w in enumerate(words) if w in lexicon]
    both = np.array(common, np.int64).reshape(-1, 2)
    return np.concatenate([hashed, both[:, 0]]).astype(np.int64), np.concatenate([*[owner[wanted] for _, wanted in found], both[:, 1]])


def word_evidence(features: np.ndarray, owners: np.ndarray, n_words: int, weights: np.ndarray) -> np.ndarray:
    """How much each word speaks for each language."""
    return np.stack([np.bincount(owners, column[features], n_words) for column in weights.T], axis=1)


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the expected number of each transition.

    ``evidence`` has the words of all texts, one text after the other. Texts advance side by side, the
    longest first, so that those still running are always the first rows.
    """
    order = np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    steps = np.concatenate([[0], np.cumsum(running)])
    rank, first = np.empty(len(lengths), int), np.cumsum(lengths) - lengths
    rank[order] = np.arange(len(lengths))
    place = np.arange(len(evidence)) - np.repeat(first, lengths)
    place = steps[place] + np.repeat(rank, lengths)

    seen, step = np.empty_like(evidence), np.exp(transitions - transitions.max())
    seen[place] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    ahead, found, pairs = np.empty_like(seen), np.empty_like(seen), np.zeros_like(step)
    state = seen[: running[0]]
    for t, n in enumerate(running):
        if t:
            state = (state[:n] @ step) * seen[steps[t] : steps[t + 1]]
        state = state / state.sum(axis=1, keepdims=True)
        ahead[steps[t] : steps[t + 1]] = state
    back = np.ones((running[0], evidence.shape[1]), evidence.dtype)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        both = ahead[steps[t] : steps[t + 1]] * back[:n]
        found[steps[t] : steps[t + 1]] = both / both.sum(axis=1, keepdims=True)
        if t:
            coming = seen[steps[t] : steps[t + 1]] * back[:n]
            before = ahead[steps[t - 1] : steps[t - 1] + n]
            back[:n] = coming @ step.T
            pairs += (before / (before * back[:n]).sum(axis=1, keepdims=True)).T @ coming * step
            back[:n] /= back[:n].sum(axis=1, keepdims=True)
    return found[place], pairs


def train(samples: list[tuple[str, str]], sequences: int = 1_000, rounds: int = 40, seed: int = 7) -> Tagger:
    """Fit the field to (language, text) samples by gradient ascent.

    Training sequences switch between languages: each is put together from passages of 5 to 50 words.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in samples})
    numbers: dict[str, int] = {}
    texts = {language: [[numbers.setdefault(w, len(numbers)) for w in text.split()] for lang, text in samples if lang == language] for language in languages}
    texts = {language: found for language, found in ((k, [w for w in v if w]) for k, v in texts.items()) if found}
    languages = sorted(texts)
    if not languages:
        return Tagger([], {}, np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0), np.float32))
    words, labels = [], []
    for _ in range(sequences):
        end = len(words) + SEQUENCE_WORDS
        while len(words) < end:
            label = int(rng.integers(len(languages)))
            text = texts[languages[label]][rng.integers(len(texts[languages[label]]))]
            start = int(rng.integers(len(text)))
            passage = text[start : start + min(int(rng.integers(5, 51)), end - len(words))]
            words += passage
            labels += [label] * len(passage)
    # Features belong to distinct words, so that a long word is spelled out once however often it is drawn.
    distinct, spelled = np.unique(words, return_inverse=True)
    named = [*numbers]
    drawn, counts = [named[i] for i in distinct], np.bincount(spelled)
    lexicon = {w: crc32(w.encode()) % FEATURES for w, n in zip(drawn, counts, strict=True) if n >= 20}

    features, owners = word_features(drawn, lexicon)
    labels, lengths = np.array(labels), np.full(sequences, SEQUENCE_WORDS)
    truth = np.eye(len(languages), dtype=np.float32)[labels]
    inside = np.arange(1, len(labels)) % SEQUENCE_WORDS != 0
    switches = truth[:-1][inside].T @ truth[1:][inside]
    weights, transitions = np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32)
    squares, past = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):  # steps shrink with the gradients seen so far
        found, pairs = forward_backward(word_evidence(features, owners, len(drawn), weights)[spelled], lengths, transitions)
        missed = [np.bincount(spelled, m, len(drawn)) for m in (truth - found).T]
        slope = np.stack([np.bincount(features, m[owners], FEATURES) for m in missed], axis=1) / len(words) - 1e-7 * weights
        squares += slope**2
        weights += 0.2 * slope / np.sqrt(squares)
        turn = (switches - pairs) / len(words) - 1e-5 * transitions
        past += turn**2
        transitions += 0.2 * turn / np.sqrt(past)
    return Tagger(languages, lexicon, weights.astype(np.float32), transitions.astype(np.float32))


def _passages(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which text each passage belongs to, and where it begins and ends with its margins, and without them."""
    counts = -(-(ends - starts) // PASSAGE_WORDS)
    texts = np.repeat(np.arange(len(starts)), counts)
    begin = starts[texts] + PASSAGE_WORDS * (np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts))
    end = np.minimum(begin + PASSAGE_WORDS, ends[texts])
    return texts, np.stack([np.maximum(begin - MARGIN_WORDS, starts[texts]), begin, end, np.minimum(end + MARGIN_WORDS, ends[texts])])


def label_texts(texts: pa.Array, tagger: Tagger) -> tuple[list[str], np.ndarray]:
    """The language of each text and the share of its words that it accounts for."""
    words = blank_separated(texts)
    distinct = words.distinct.to_pylist()
    lettered = words.total(np.array([*map(has_letter, distinct)], np.int64)) > 0
    if not tagger.languages or not lettered.any():
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    evidence = word_evidence(*word_features(distinct, tagger.lexicon), len(distinct), tagger.weights).astype(np.float32)
    starts, ends = words.ends[:-1], np.where(lettered, words.ends[1:], words.ends[:-1])
    owners, bounds = _passages(starts, ends)
    shares = np.zeros((len(texts), len(tagger.languages)))
    for k in range(0, len(owners), BATCH_PASSAGES):
        first, begin, end, last = bounds[:, k : k + BATCH_PASSAGES]
        lengths = last - first
        before = np.cumsum(lengths) - lengths
        places = words.places[np.repeat(first - before, lengths) + np.arange(lengths.sum())]
        found, _ = forward_backward(evidence[places], lengths, tagger.transitions)
        sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=float)])
        np.add.at(shares, owners[k : k + BATCH_PASSAGES], sums[before + end - first] - sums[before + begin - first])
    shares /= np.maximum(ends - starts, 1)[:, None]
    best = [tagger.languages[i] if known else UNDETERMINED for i, known in zip(shares.argmax(axis=1), lettered, strict=True)]
    return best, np.minimum(shares.max(axis=1), 1.0)


@cache
def _loaded(packed: bytes) -> Tagger:
    return pickle.loads(packed)


def fit_tagger(labelled: DataFrame, docs_per_language: int = 300, bytes_per_language: int = 4_000_000) -> Tagger:
    """Train on up to ``docs_per_language`` texts of each ``lang``, in the order of a hash of ``doc_id``.

    No text is drawn for a language once it has ``bytes_per_language``, so one text at most goes beyond that.
    """
    usable = labelled.where("lang is not null and text is not null")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sized = usable.select("doc_id", "lang", F.octet_length("text").cast("long").alias("size")).withColumn("draw", F.row_number().over(drawn))
    few = sized.where(F.col("draw") <= docs_per_language).withColumn("before", F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    ids = few.where(F.col("before") < bytes_per_language)
    texts = usable.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id").select("lang", "text", "doc_id")
    return train([(r["lang"], r["text"]) for r in sorted(texts.collect(), key=lambda r: (r["doc_id"], r["lang"], r["text"]))])


def identify(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, with ``lang_pred`` and ``score``.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if there was
    nothing to learn from.
    """
    ship_package(docs.sparkSession)
    packed = pickle.dumps(tagger)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for a, b in blocks(texts, BATCH_BYTES):
                languages, scores = label_texts(texts[a:b], _loaded(packed))
                yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), labelled("text").alias("found")).select("row", "found.*")


def in_part(parts: int, part: int) -> Column:
    """Whether a document belongs to a part of the corpus that is drawn by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    tagger = fit_tagger(docs.where(~in_part(4, 2)))
    found = identify(docs.select("doc_id", "text", in_part(4, 2).alias("held_out")), tagger)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
