"""Personal data in texts: fixed formats first, then identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers have formats of their own. They serve as
seeds: the words before them become patterns, patterns and the identifiers that follow them form
a graph, and confidence passes back and forth over it. Identifiers of unknown format that follow
a trusted pattern are personal data too ("my member number is K-20817").
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.llm.corpus import read_documents, settle


@dataclass(frozen=True)
class Kind:
    """A format: text without ``hint`` cannot match ``pattern``; ``holds`` tests a match, as SQL over ``value``.

    Patterns are possessive and start only where a match can start, so they take linear time and
    no stack on texts of any length.
    """

    name: str
    hint: str
    pattern: str
    holds: str


DIGITS = "regexp_replace(value, '[^0-9]', '')"
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"forall(split(value, '\\.'), part -> coalesce(try_cast(concat('0', ltrim('0', part)) as int), 256) <= 255)",
    ),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++", f"length({DIGITS}) between 13 and 19 and luhn_check({DIGITS})"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({DIGITS}) between 9 and 15"),
)
#: What may be an identifier: letters, digits, hyphens and underscores with a digit among them.
IDENTIFIER = Kind("identifier", "[0-9]", r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+", f"length({DIGITS}) >= 4")
#: The two words before an entity, with their punctuation, are its pattern.
CONTEXT = r"(\S+\s+\S+?)\s*$"
CONTEXT_CHARS = 64


def _matches(kind: Kind) -> Column:
    """Spans of the matches that hold, in order. What lies between the matches gives their places."""
    gaps, found = F.split("text", kind.pattern, -1), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
    spans = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("value")),
        F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<kind: string, start: int, end: int, value: string, before: string>>))"),
        lambda done, x: F.struct(
            (done["at"] + F.char_length(x["gap"]) + F.coalesce(F.char_length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), done["spans"])
            .otherwise(
                F.array_append(
                    done["spans"],
                    F.struct(
                        F.lit(kind.name).alias("kind"),
                        (done["at"] + F.char_length(x["gap"])).alias("start"),
                        (done["at"] + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("end"),
                        x["value"].alias("value"),
                        F.right(x["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
                    ),
                )
            )
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.col("text").rlike(kind.hint), spans)


def _holding(kind: Kind, column: str) -> Column:
    test = kind.holds.replace("value", "s.value")
    return F.expr(f"coalesce(filter({column}, s -> {test}), cast(array() as array<struct<kind: string, start: int, end: int, value: string, before: string>>))")


def entity_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``base`` (spans of the fixed formats) and ``candidates`` (possible identifiers
    outside them). A null text counts as empty. Spans are in code points, the end exclusive."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    every = (*KINDS, IDENTIFIER)
    raw = rows.select("doc_id", "text_key", *[_matches(k).alias(k.name) for k in every])
    held = raw.select("doc_id", "text_key", *[_holding(k, k.name).alias(k.name) for k in every])
    based = held.select("doc_id", "text_key", F.concat(*[k.name for k in KINDS]).alias("base"), "identifier")
    outside = F.expr("filter(identifier, c -> not exists(base, b -> c.start < b.end and b.start < c.end))")
    return based.select("doc_id", "text_key", "base", outside.alias("candidates"))


def learn_patterns(spans: DataFrame, rounds: int = 3, min_seeds: int = 3, min_confidence: float = 0.8) -> DataFrame:
    """Patterns that announce personal data, with their ``confidence``.

    In each round a pattern gets the mean confidence of the different identifiers that follow it
    (seeds have 1, and one unknown is added to each pattern), and an identifier that of its best pattern.
    A pattern is used once at least ``min_seeds`` different seeds or identifiers of ``min_confidence``
    follow it. While new patterns come in this way, ``rounds`` start anew.
    """
    pattern = F.lower(F.regexp_extract("span.before", CONTEXT, 1))
    seen = spans.select(F.explode(F.concat("base", "candidates")).alias("span")).select(
        F.regexp_replace(pattern, r"\s+", " ").alias("pattern"), F.xxhash64("span.value").alias("entity"), (F.col("span.kind") != IDENTIFIER.name).cast("double").alias("seed")
    )
    edges = settle(seen.where("pattern != ''").groupBy("pattern", "entity").agg(F.max("seed").alias("seed")))
    # A pattern before fewer different entities can never be used.
    possible = edges.groupBy("pattern").agg(F.count("*").alias("entities")).where(F.col("entities") >= min_seeds).select("pattern")
    edges = settle(edges.join(possible, "pattern")).withColumn("trust", F.col("seed"))
    used, left = 0, rounds
    while left:
        backed = F.count_if((F.col("seed") == 1) | (F.col("trust") >= min_confidence))
        scored = edges.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + 1)).alias("confidence"), backed.alias("backed"))
        scored = settle(scored.where(F.col("backed") >= min_seeds).select("pattern", "confidence"))
        before, used = used, scored.count()
        left = (rounds if used > before else left) - 1
        if not used or not left:
            break
        best = edges.select("pattern", "entity").join(scored, "pattern").groupBy("entity").agg(F.max("confidence").alias("best"))
        edges = settle(edges.select("pattern", "entity", "seed").join(best, "entity", "left").withColumn("trust", F.greatest("seed", F.coalesce("best", F.lit(0.0)))))
    return scored.where(F.col("confidence") >= min_confidence)


def find_personal_data(docs: DataFrame, **learning) -> DataFrame:
    """``doc_id``, ``text_key`` (``xxhash64`` of the text), ``base`` and ``found``, the spans added by context.

    One row for each row of ``docs``. The same text under the same ``doc_id`` gets the same spans.
    """
    spans = settle(entity_spans(docs))
    trusted = learn_patterns(spans, **learning)
    pattern = F.regexp_replace(F.lower(F.regexp_extract("span.before", CONTEXT, 1)), r"\s+", " ")
    candidates = spans.select("doc_id", "text_key", F.explode("candidates").alias("span")).withColumn("pattern", pattern)
    added = candidates.join(trusted, "pattern").groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("span")).alias("found"))
    added = added.withColumnsRenamed({"doc_id": "of", "text_key": "of_key"})
    joined = spans.join(added, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")
    return joined.select("doc_id", "text_key", "base", F.coalesce("found", F.expr("slice(candidates, 1, 0)")).alias("found"))


def redact(docs: DataFrame, **learning) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, such as ``<email>``.

    Columns and rows stay. Texts without personal data, null ones included, are unchanged; of
    overlapping spans the earliest is replaced, with all it covers.
    """
    spans = find_personal_data(docs, **learning).where("size(base) + size(found) > 0").distinct()
    marks = spans.select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"), F.expr("array_sort(transform(concat(base, found), s -> struct(s.start, s.end, s.kind)))").alias("marks"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(marks, F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")
    clean = F.expr(
        """aggregate(marks, struct(0 as at, cast(array() as array<string>) as parts),
             (done, m) -> if(m.start < done.at,
               struct(greatest(done.at, m.end) as at, done.parts as parts),
               struct(m.end as at, concat(done.parts, array(substring(row.text, done.at + 1, m.start - done.at), concat('<', m.kind, '>'))) as parts)),
             done -> concat(array_join(done.parts, ''), substring(row.text, done.at + 1)))"""
    )
    return joined.select(F.when(F.col("marks").isNull(), F.col("row.text")).otherwise(clean).alias("clean"), "row").select(
        *[F.col("clean").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(base, s -> s.kind = '{k.name}')) as bigint)").alias(f"n_{k.name}") for k in KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("concat(base, found)").alias("spans"),
    )
