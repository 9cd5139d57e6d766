"""Quality rules by host.

Each document is measured and tested against a few rules. Failures are counted by host, and a
host's failure rates are shrunk towards those of all hosts by a beta prior fitted to them, so that
two bad pages do not condemn a small site. Documents then get the verdict on their host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, settle, ship_package

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
#: Rules as SQL over the measures; a document fails where one is true. The first two drop the
#: document itself, the others only count against its host.
DOCUMENT_RULES = {"short": "n_words < 20", "repetitive": "100 * n_repeat_words > 30 * n_words"}
HOST_RULES = DOCUMENT_RULES | {"symbols": "10 * n_symbols > word_chars", "repeated_lines": "5 * n_dup_lines > n_lines"}
#: A host is rejected if, for some rule, more than this share of its documents fails.
MAX_FAILURE_RATE = 0.5


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Number of words that lie in windows found twice or more, the first time included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):  # a polynomial in an odd base, modulo 2^64
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    # A start covers `window` words, or fewer if the next start comes sooner.
    return int(np.minimum(np.diff(starts, append=starts[-1] + window), window).sum())


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines of a text."""
    raw = text.encode()
    words = raw.split()
    blanks = len(raw) - sum(map(len, words))
    lines = raw.split(b"\n")
    full = [x for x in lines if x.strip()]
    return len(words), len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)), len(full) - len({*full}), repeated_words(words), len(lines)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")


def host_rates(measured: DataFrame) -> DataFrame:
    """Each host's number of documents and, for each rule, its shrunk failure rate ``rate_<rule>``.

    The prior's mean is the failure rate of all documents. Its weight, in documents, follows from how
    much the hosts' rates differ beyond what chance gives hosts of their size.
    """
    failures = [F.sum(F.expr(f"cast({rule} as long)")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = measured.where(F.col("source").isNotNull()).groupBy("source").agg(F.count("*").alias("n_docs"), *failures)
    prior = hosts.agg(
        F.avg(1 / F.col("n_docs")).alias("chance"),
        *[(F.sum(r) / F.sum("n_docs")).alias(f"mean_{r}") for r in HOST_RULES],
        *[F.coalesce(F.var_samp(F.col(r) / F.col("n_docs")), F.lit(0.0)).alias(f"spread_{r}") for r in HOST_RULES],
    )

    def shrunk(rule: str) -> Column:
        by_chance = F.col(f"mean_{rule}") * (1 - F.col(f"mean_{rule}"))
        excess = F.greatest(F.col(f"spread_{rule}") - by_chance * F.col("chance"), by_chance / 1e4)
        weight = F.when(excess > 0, F.greatest(by_chance / excess - 1, F.lit(1.0))).otherwise(1.0)
        return ((F.col(rule) + weight * F.col(f"mean_{rule}")) / (F.col("n_docs") + weight)).alias(f"rate_{rule}")

    return hosts.crossJoin(F.broadcast(prior)).select("source", "n_docs", *[shrunk(r) for r in HOST_RULES])  # the prior is one row


def judge(docs: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Measures, ``base_failed``, ``host_rate`` (the worst of the host's rates) and ``kept`` for each row of ``docs``.

    Reads ``doc_id``, ``text`` and ``source``, the host. A null text has no words and fails. Documents without
    a host are judged on their own, with a null ``host_rate``.
    """
    ship_package(docs.sparkSession)
    measures = F.pandas_udf(_measured, ", ".join(f"{m} long" for m in MEASURES))
    measured = docs.select("doc_id", "source", measures(F.coalesce("text", F.lit(""))).alias("m")).select("doc_id", "source", "m.*")
    measured = settle(measured)
    rates = settle(host_rates(measured).select("source", F.greatest(*[f"rate_{r}" for r in HOST_RULES]).alias("host_rate")))
    failed = F.expr(" or ".join(f"({rule})" for rule in DOCUMENT_RULES.values()))
    return measured.join(rates, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.coalesce("host_rate", F.lit(0.0)) <= max_failure_rate)).alias("kept"),
        "source", "host_rate",
    )


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether it stays, given its own quality and its host's."""
    return judge(read_documents(spark, tables_dir))
