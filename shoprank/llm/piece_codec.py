"""SentencePiece encoding and decoding through a table of distinct chunks.

In a vocabulary where no piece runs from a word into the space after it, merging never does so
either. A text can then be cut before each space that follows a word. Each distinct chunk is
segmented once, and a text's ids are those of its chunks in order. Words repeat a lot, which
saves most of the segmentation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.chunks import ChunkTable
from shoprank.llm.corpus import read_documents, ship_package

MARK = "▁"
_CHUNK = re.compile(" *[^ ]+| +")
#: Text and ids put before a chunk, so that its first space counts as following a word.
_GUARD = "a"


def split_chunks(text: str) -> list[str]:
    """Cut a text before each run of spaces; the model itself puts a space before a text."""
    return _CHUNK.findall(" " + text.replace(MARK, " ")) if text else []


@cache
def chunk_coder(model: bytes) -> ChunkTable:
    """A table from chunks to their number of ids, the ids as decimal text, and the decoded text."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    guard = pieces.encode(_GUARD)

    def code(chunks: list[str]) -> list[tuple[int, str, str]]:
        ids = [x[len(guard) :] for x in pieces.encode([_GUARD + c for c in chunks], num_threads=1)]
        texts = pieces.decode([guard + x for x in ids], num_threads=1)
        return [(len(x), ",".join(map(str, x)), t[len(_GUARD) :]) for x, t in zip(ids, texts, strict=True)]

    probe = " ab  cd e "
    crossing = any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(len(pieces)))
    if crossing or ",".join(x[1] for x in code(split_chunks(probe))) != ",".join(map(str, pieces.encode(probe))):
        raise ValueError("this model joins words or rewrites spaces, so its texts can't be cut into chunks")
    return ChunkTable(code)


def _coder(model: bytes) -> Callable:
    @F.pandas_udf("n_tokens long, ids string, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = chunk_coder(model)
        for texts in batches:
            rows = []
            for text in texts:
                parts = table.values(split_chunks(text))
                rows.append((sum(p[0] for p in parts), ",".join([p[1] for p in parts]), "".join([p[2] for p in parts])[1:]))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids", "decoded"])

    return coded


def encode_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode the column ``text`` and decode the ids again.

    Returns the columns of ``docs`` in a struct ``row``, with ``n_tokens``, ``ids`` (decimal, joined by commas)
    and ``decoded``. A null text counts as empty and has no ids. The model file is read here and sent
    along with the tasks.
    """
    ship_package(docs.sparkSession)
    coded = _coder(Path(model_path).read_bytes())(F.coalesce("text", F.lit("")))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), coded.alias("coded")).select("row", "coded.*")


def piece_ids(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_decode(read_documents(spark, tables_dir).select("doc_id", "text"), path)
    return coded.select("row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
