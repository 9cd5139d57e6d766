"""Token counts, token alignment and vector codes against plain versions of their rules."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoprank.llm import token_alignment, token_counts, vector_codes

# Texts are made up for the tests: pieces that tokenizers treat in special ways, put together by chance.
PIECES = [*"abdemstlrv'  \n\t.!?019ÉéΣσİǅⅧ½²中字🙂«“", "́", "\x1c", "\x85", "\xa0", "　", "<|endoftext|>", "</s>", "<0x41>", " the", "ing", "'re", "  ", "▁"]


def made_up_texts(n: int) -> list:
    draw = random.Random(7)
    texts = ["".join(draw.choices(PIECES, [1] * (len(PIECES) - 1) + [0.1], k=draw.randint(0, 40))) for _ in range(n)]
    return [None, "", " ", "the same text", "the same text", "x" * 30_000, "ab'" * 2_000, "<|endoftext|>́a", *texts]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    return Tokenizer.from_file(f"{folder}/word_bpe_49k.json"), byte_level, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, texts = str(tmp_path_factory.mktemp("tables")), made_up_texts(1500)
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, row string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_token_counts_equal_the_library(spark, tables, tokenizers):
    folder, texts = tables
    found = {r.doc_id: r for r in token_counts.document_token_counts(spark, folder, limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizers[0].encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 100), text


def test_transducer_starts_anew_without_a_trace(monkeypatch, tokenizers):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        transducer = token_counts.token_counter(file.read()).transducer
    words = [w.encode() for w in ("information", "strengthen", "zzyzx", "a", "strengthening") * 3]
    before = transducer.count(words)
    monkeypatch.setattr(token_counts, "MOST_STATES", 10)
    assert transducer.count(words) == before == [len(tokenizers[0].encode(w.decode(), add_special_tokens=False).ids) for w in words]


def plain_alignment(text, byte_level, pieces):
    """Groups of ids, and pairs of linked ids."""
    if not text:
        return [], []
    a, b = byte_level.encode(" " + text, add_special_tokens=False), pieces.encode(text)
    alphabet = token_alignment.byte_alphabet()
    raw_a = [bytes(alphabet[c] for c in t) for t in a.tokens]
    raw_b = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return [], []
    ends_a, ends_b = [*accumulate(map(len, raw_a))], [*accumulate(map(len, raw_b))]
    groups, i, j = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a.ids[i:x], b[j:y]))
        i, j = x, y
    return groups, [p for g in groups for p in product(*g)]


def test_alignment_equals_a_plain_version(spark, tables, tokenizers):
    folder, texts = tables
    want, documents, highest = [plain_alignment(t, *tokenizers[1:]) for t in texts], Counter(), defaultdict(int)
    for _, links in want:
        documents.update({*links})
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    found = {r.doc_id: r for r in token_alignment.aligned_documents(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(want):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert found[i].asDict() == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups), "n_groups": len(groups), "n_links": len(links),
            "n_best": sum(documents[p] == highest[p[0]] for p in links), "count_sum": sum(documents[p] for p in links),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if groups else "",
        }, texts[i]


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors by vec_id, and the codebooks."""
    usable = {i: np.floor(np.array(v, float) * 256).astype(int).reshape(parts, -1) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    books = np.array([usable[i] for i in sorted(usable)[:entries]]).transpose(1, 0, 2)
    for step in range(rounds + 1):
        squares = {i: ((v[:, None] - books) ** 2).sum(axis=2) for i, v in usable.items()}
        codes = {i: s.argmin(axis=1) for i, s in squares.items()}
        if step == rounds:
            return codes, {i: int(s.min(axis=1).sum()) for i, s in squares.items()}, books
        moved = books.copy()
        for part, entry in product(range(parts), range(books.shape[1])):
            mine = [v[part] for i, v in usable.items() if codes[i][part] == entry]
            if mine:
                moved[part, entry] = np.sum(mine, axis=0) // len(mine)
        books = moved


def made_up_vectors(n: int) -> list:
    draw = np.random.default_rng(5)
    # Coarse values, so that many distances are equal.
    vectors = (draw.integers(-6, 7, (n, 64)) / 16 + draw.integers(0, 3, (n, 1)) / 4).astype(np.float32).tolist()
    vectors[3], vectors[5][2], vectors[7][0], vectors[9][1] = None, None, float("nan"), float("-inf")
    vectors[20] = vectors[21]
    return [(i, v, None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]


def test_vector_codes_equal_a_plain_version(spark, tmp_path):
    rows = made_up_vectors(700)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes(rows, 16, 64, 2)
    labels = defaultdict(int)
    for i, _, label in rows:
        labels[label] += errors.get(i, 0)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    assert found == {i: (bytes(c.tolist()).hex(), errors[i], labels[rows[i][2]], digest) for i, c in codes.items()}


def test_bounds_spare_most_measurements_over_many_rounds():
    draw = np.random.default_rng(2)
    points = draw.integers(0, 5000, (4000, 1, 4)) // 1000 * 1000 + draw.integers(0, 60, (4000, 1, 4))
    history = [points[:30].transpose(1, 0, 2)]
    entries, second, stamps = np.zeros((4000, 1), np.uint16), np.zeros((4000, 1)), np.zeros((4000, 1), np.uint8)
    for _ in range(8):
        assigner = vector_codes.Assigner(history)
        assigner.assign(points, entries, second, stamps)
        assert (entries[:, 0] == ((points - history[-1]) ** 2).sum(axis=2).argmin(axis=1)).all()
        moved = [points[entries[:, 0] == k, 0].mean(axis=0) if (entries == k).any() else history[-1][0, k] for k in range(30)]
        history.append(np.floor(moved).astype(np.int64)[None])
    assert assigner.measured < 1000


@pytest.mark.parametrize("n", [0, 10])
def test_few_vectors_have_short_codebooks(spark, n):
    rows = spark.createDataFrame(made_up_vectors(30)[10 : 10 + n], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(rows)
    assert coded.count() == n and books.shape[:2] == (16, n) and all(r.error == 0 for r in coded.collect())


def test_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (token_counts.document_token_counts, token_alignment.aligned_documents, vector_codes.vector_codes):
        assert job(spark, str(tmp_path)).count() == 0
