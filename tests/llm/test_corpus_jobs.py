"""Each corpus job against a plain version of its rule, over a few rows with odd ones among them."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

import corpus_pipeline
from shoprank.llm import exact_dedup, host_quality, language_id, line_dedup, packing, personal_data, piece_codec, sharding, simhash, vocabulary

SHARED = "This line stands in many of the texts"
# Texts, addresses and numbers are made up for the tests.
TEXTS = [
    None, "", " ", "word", f"one\n{SHARED}\nend", f"two\n  {SHARED.upper()} \n", f"{SHARED}\nthree", "same text here", "same text here",
    "mail a@b.c%d@e.org or call +1 (212) 555-0100", "card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25", "▁ a  b é́ ", "x" * 100_000, "a.b" * 20_000 + "@",
]
SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 3 else "host", "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None, None, None)], SCHEMA).repartition(3).cache()


def test_exact_copies_keep_the_largest_id(docs):
    found = [Row(**r.asDict() | {"doc_id": r.row.doc_id}) for r in exact_dedup.find_copies(docs).collect()]
    same = [r for r in found if r.doc_id in (7, 8)]
    assert {r.keep_id for r in same} == {8} and {r.group_size for r in same} == {3} and sum(r.kept for r in same) == 1
    assert {r.doc_id: r.keep_id for r in found}[0] == 1 and len(found) == len(TEXTS) + 2


def test_shards_are_even_and_without_gaps(docs):
    found = sharding.shuffle_into_shards(docs, 5, bucket_bytes=1000).collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(5)]
    assert all(x == list(range(len(x))) for x in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sorted(str(r.row) for r in found) == sorted(str(r) for r in docs.collect())


def test_written_shards_hold_every_row(docs, spark, tmp_path):
    sharding.write_shards(sharding.shuffle_into_shards(docs, 5, bucket_bytes=1000), f"{tmp_path}/shards")
    found = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted(str(r.row) for r in found) == sorted(str(r) for r in docs.collect()) and {r.shard for r in found} == {*range(5)}


def test_shared_lines_stay_in_the_last_document(docs):
    found = {r.row.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert (found[4].kept_text, found[5].kept_text, found[6].kept_text) == ("one\nend", "two\n", f"{SHARED}\nthree")
    assert (found[4].n_lines, found[4].n_dropped, found[0].n_lines, found[0].kept_text) == (3, 1, 1, "")


def test_personal_data_is_found_and_replaced(docs):
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[9] == "mail <email><email> or call <phone>" and clean[10] == "card <card>, host 10.0.0.256 and <ip>"
    assert clean[0] is None and clean[12] == TEXTS[12] and clean[13] == TEXTS[13]


def test_context_announces_unseen_identifiers(spark):
    known = [(i, f"my contact is u{i}@mail.org", None, None, None, None) for i in range(20)]
    rows = spark.createDataFrame([*known, (99, "my contact is K-20817, page 1234", None, None, None, None)], SCHEMA)
    assert {r.doc_id: r.text for r in personal_data.redact(rows).collect()}[99] == "my contact is <identifier>, page 1234"


def test_found_identifiers_bring_in_new_contexts(spark):
    """No address follows the second context, only member numbers that the first one announced. All are made up."""
    texts = [f"my contact is u{i}@mail.org" for i in range(400)] + [f"my contact is K-{20000 + i}" for i in range(40)]
    texts += [f"member number K-{20000 + i}" for i in range(45)] + [f"page number {30000 + i}" for i in range(45)]
    clean = [r.text for r in personal_data.redact(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()]
    assert clean.count("member number <identifier>") == 45 and sum(t.startswith("page number 3") for t in clean) == 45


def test_identifiers_need_no_adjacent_digits(spark):
    known = [(i, f"my contact is u{i}@mail.org", None, None, None, None) for i in range(20)]
    rows = spark.createDataFrame([*known, (99, "my contact is K2a0b8c1", None, None, None, None)], SCHEMA)  # made up for the test
    assert {r.doc_id: r.text for r in personal_data.redact(rows).collect()}[99] == "my contact is <identifier>"


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_codec.encode_decode(docs, path).collect():
        ids = model.encode(r.row.text or "")
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), ",".join(map(str, ids)), model.decode(ids))


def test_packing_fills_windows_with_the_mixture():
    totals = [50_000, 20_000, 700]
    rounds, taken = packing.Rounds(totals, [0.5, 0.4, 0.1], 1000), {}
    for queue, total in enumerate(totals):
        for _, n, window, offset in rounds.pieces(queue, 0, total):
            taken.setdefault(window, []).append((offset, n, queue))
    assert sorted(taken) == list(range(71))
    for window, pieces in taken.items():
        ends = [0, *(o + n for o, n, _ in sorted(pieces))]
        assert [o for o, _, _ in sorted(pieces)] == ends[:-1] and (ends[-1] == 1000 or window == 70)
    assert all(abs(n - share) <= 1 for _, n, q in taken[3] for share in [[500, 400, 100][q]])


@pytest.mark.parametrize("targets", [None, {f"host{i}": 1.0 for i in range(300)}])
def test_small_sources_are_mixed_in_every_window(spark, targets):
    rows = spark.createDataFrame([(4 * i + k, "a b c d e f g h i", f"host{i}") for i in range(400) for k in range(4)], "doc_id long, text string, source string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.pack_mixture(rows, file.read(), targets, window=1000).collect()
    named = len(targets or range(400))
    windows = {}
    for r in pieces:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.doc_id // 4))
    assert sorted(windows) == list(range(16)) and sum(r.length for r in pieces) == 16_000
    for number, found in windows.items():
        ends = [0, *(o + n for o, n, _ in sorted(found))]
        assert [o for o, _, _ in sorted(found)] == ends[:-1] and ends[-1] == 1000
        if number < named * 40 // 1000:
            assert len({host for _, _, host in found}) > 80 and all(host < named for _, _, host in found)


def test_the_last_stage_keeps_the_tokens(docs, spark):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    _, stage = corpus_pipeline.STAGES[-1]
    pieces = sorted((r.start, bytes(r.ids)) for r in stage(spark, docs, "").where("doc_id = 9").collect())
    ids = [int.from_bytes(x[i : i + 4], "little") for _, x in pieces for i in range(0, len(x), 4)]
    assert ids == [*model.encode(TEXTS[9], add_special_tokens=False).ids, packing.END_ID]


def test_near_fingerprints_are_connected(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(30)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), n)) for p in prints for n in (1, 2, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = [(r.a, r.b) for r in simhash.similar_fingerprints(spark.createDataFrame([Row(print=p) for p in signed])).collect()]

    def groups(pairs):
        root = {p: p for p in signed}

        def top(p):
            return p if root[p] == p else top(root[p])

        for a, b in pairs:
            root[top(a)] = top(b)
        return {frozenset(q for q in signed if top(q) == top(p)) for p in signed}

    def far(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count() > 3

    assert not any(far(a, b) for a, b in links)
    assert groups(links) == groups([(a, b) for a in signed for b in signed if not far(a, b)])


def test_hosts_and_measures(docs):
    found = {r.doc_id: r for r in host_quality.judge(docs).collect()}
    assert found[3].base_failed and not found[3].kept and found[0].n_words == 0
    words = [random.Random(i).choice("ab") for i in range(200)]
    text, windows = " ".join(words), [tuple(words[i : i + 8]) for i in range(193)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert host_quality.measure(text)[4] == len(covered)


def test_languages_of_texts():
    samples = [("en", "the thing with that and this one"), ("de", "der und das ist nicht auch über")] * 5
    tagger = language_id.train(samples, sequences=50, rounds=10)
    languages, scores = language_id.label_texts(pa.array([None, "12 34", "½ ² Ⅷ", "that thing " * 300, "nicht das", ""]), tagger)
    assert languages == ["und", "und", "und", "en", "de", "und"] and all(0 <= s <= 1 for s in scores)


def test_words_are_looked_up_for_many_texts_together():
    texts, lookups = pa.array(["ab c", None, "", "c " * 1_500_000, "d" * 3_000_000, "c ab", "e c"]), []
    table = vocabulary.IdTable(lambda words: [[ord(c) for c in w[:2]] for w in words], "<u2")
    find = table.find
    table.find = lambda distinct: lookups.append(len(distinct)) or find(distinct)
    parts = list(packing.text_ids(texts, table))
    found = [np.frombuffer(x, "<u2").tolist() for _, _, ids in parts for x in ids.to_pylist()]
    assert found == [[*(ord(c) for w in (t or "").split() for c in w[:2]), packing.END_ID] for t in texts.to_pylist()]
    assert len(lookups) == 1 < len(parts) and [a for a, _, _ in parts] == [0, *(b for _, b, _ in parts[:-1])]


def test_passages_are_labelled_as_if_uncut(monkeypatch):
    samples = [("en", "the thing with that and this one in no"), ("de", "der und das ist nicht auch über in no")] * 5
    tagger, rng = language_id.train(samples, sequences=50, rounds=10), random.Random(5)
    text = pa.array([" ".join(rng.choice(samples[i // 90 % 2][1].split()) for i in range(2000))])
    _, cut = language_id.label_texts(text, tagger)
    monkeypatch.setattr(language_id, "PASSAGE_WORDS", 5000)
    assert language_id.label_texts(text, tagger)[1] == pytest.approx(cut, abs=1e-5)


def test_a_very_long_word_is_learned_from_once():
    samples = [("en", "the thing with that"), ("de", "der und das ist"), ("en", "x" * 1_000_000)]
    assert language_id.label_texts(pa.array(["that thing"]), language_id.train(samples, sequences=50, rounds=2))[0] == ["en"]
