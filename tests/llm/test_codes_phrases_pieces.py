"""Vector codes, collocations and SentencePiece ids against plain versions of the same rules.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelake.llm import codes, phrases, pieces
from procurelake.session import ship_package


@pytest.fixture(scope="module")
def docs(spark):
    """Passages that repeat, long pieces without punctuation, and odd rows; columns with clashing names."""
    ship_package(spark)
    dice = random.Random(4)
    words = {g: [f"{g}{a}{b}" for a in "aeiou" for b in "lmnrst"] for g in ("xx", "yy")}
    passage = " ".join(dice.choices(words["xx"], k=60))
    rows = []
    for i in range(150):
        g = ("xx", "yy")[i % 2]
        text = " ".join(dice.choice(words[g]) + dice.choice(["", "", "", ",", ".\n", "  ", "\tNew York\t"])
                        for _ in range(dice.randint(20, 80)))
        rows.append((i, text + (f" {passage} " if i % 3 == 0 else ""), g))
    rows += [(3, rows[3][1], "xx"), (None, "xxal yyal", None), (200, None, "xx"), (201, "", None), (202, " \t\n.,", "zz"),
             (203, "xxal " * 30_000, None), (204, "▁xxal  ▁ <s> é\x00\U0001f600 ", "xx"), (205, "x" * 50_000, "yy")]
    return spark.createDataFrame([(*r, 1, "n", 2.0) for r in rows],
                                 "doc_id long, text string, lang string, n int, chunk string, score double")


def plain_collocations(rows, least: int, most: int) -> list[tuple]:
    found, n = Counter(), Counter()
    for r in rows:
        lang = r["lang"] or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), r["text"] or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                found.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    several = {p: a for p, a in found.items() if a >= least and len(p[1]) > 1}
    inner = {(lang, words[i:i + k]) for (lang, words), a in several.items() for k in range(2, len(words))
             for i in range(len(words) - k + 1) if 100 * a >= 80 * found[lang, words[i:i + k]]}
    ranked = defaultdict(list)
    for (lang, w), a in several.items():
        if (lang, w) not in inner:
            score, k = min((2_000_000 * a // (found[lang, w[:k]] + found[lang, w[k:]]), k) for k in range(1, len(w)))
            ranked[lang].append((-score, -a, " ".join(w).encode(), found[lang, w[:k]], found[lang, w[k:]]))
    return sorted((lang, i, p.decode(), -a, left, right, n[lang], -score) for lang, all_ in ranked.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(all_)[:most], 1))


@pytest.mark.parametrize("most", [7, 2000])
def test_collocations_equal_plain_counting(docs, most):
    got = phrases.mine_phrases(docs, least=5, most=most)
    want = plain_collocations(docs.collect(), 5, most)
    assert sorted(map(tuple, got.collect())) == want
    assert max(r[1] for r in want) == min(most, 7) or most == 2000


def test_collocations_do_not_depend_on_the_filter(docs):
    # A filter of 1,024 bits lets nearly everything through.
    dictionary = phrases.chunk_dictionary(docs).checkpoint()
    few, many = (phrases.count_phrases(dictionary, 5, bits).collect() for bits in (10, 27))
    assert sorted(few) == sorted(many)


def test_no_documents_have_no_collocations(docs):
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_chunks_hold_every_word_once():
    words = [f"w{i % 57}".encode() for i in range(500)]
    chunks = [(c.split(), k) for c, k in phrases.chunks_of(b"  ".join(words))]
    assert [w for c, k in chunks for w in c[:len(c) - k]] == words and len(chunks) > 10
    assert all(c[len(c) - k:] == after[:k] and k for (c, k), (after, _) in zip(chunks, chunks[1:]))


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_on_whole_texts(docs, model):
    from sentencepiece import SentencePieceProcessor
    plain = SentencePieceProcessor(model_file=model)
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    want = []
    for r in docs.collect():
        ids = plain.encode(r.text or "")
        want.append((str(r.doc_id), ids, plain.decode(ids)))
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in rows) == sorted(want)
    assert pieces.encode_pieces(docs.limit(0), model).count() == 0
    given = docs.sparkSession.createDataFrame([(None,), ([],), ([1, 15043, 2],)], "ids array<int>")
    assert {r.decoded for r in pieces.decode_pieces(given, model).collect()} == {None, "", plain.decode([1, 15043, 2])}


def test_texts_cut_into_slices_keep_their_pieces(model, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP", 7)
    monkeypatch.setattr(pieces, "TABLE_BYTES", 5_000)
    from sentencepiece import SentencePieceProcessor
    dice = random.Random(1)
    parts = ["a", "the", " ", "  ", "▁", "\n", "\t", "é", "　", "漢", "\U0001f600", "\x00", "</s>", "<0x0A>", "x" * 30]
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 12))) for _ in range(3_000)]
    codec = pieces.PieceCodec(model)
    assert codec.by_word
    assert [i.tolist() for i in codec.encode(texts)] == SentencePieceProcessor(model_file=model).encode(texts)


def plain_codes(rows, parts: int, entries: int) -> tuple[list, list]:
    """Every part against every entry, twice, and once more for the codes."""
    kept = [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    values = np.floor(np.array([r.embedding for r in kept], np.float64) * 256).astype(np.int64)
    first = {}
    for i in sorted((i for i, r in enumerate(kept) if r.vec_id is not None),
                    key=lambda i: (kept[i].vec_id, kept[i].embedding)):
        first.setdefault(kept[i].vec_id, i)
    start = list(first.values())[:entries]
    found, books, error = [], [], 0
    for part in np.split(values, parts, axis=1):
        book = part[start].copy()
        for step in range(3):
            far = ((part[:, None] - book) ** 2).sum(axis=-1)
            owner = far.argmin(axis=1)
            for e in set(owner.tolist()) if step < 2 else ():
                book[e] = part[owner == e].sum(axis=0) // (owner == e).sum()
        found.append(owner)
        books.append(book.tolist())
        error = error + far.min(axis=1)
    return sorted(zip([str(r.vec_id) for r in kept], np.array(found).T.tolist(), error.tolist())), books


def test_codes_equal_comparing_everything(spark):
    dice = np.random.default_rng(2)
    centers = dice.normal(size=(9, 8))
    rows = [(i, (centers[i % 9] + dice.normal(size=8) * 0.05).tolist(), i % 3 or None) for i in range(3_000)]
    rows += [(9_000 + i, rows[5][1], 1) for i in range(300)]                  # one vector many times
    rows += [(5, rows[5][1], None), (6, [0.0] * 8, 2), (None, rows[8][1], 2), (-1, None, 1), (-2, [], 1),
             (-3, [1.0] * 7 + [None], 1), (-4, [float("nan")] * 8, 1), (-5, [float("-inf")] * 8, 1)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                    "vec_id long, embedding array<float>, label int, id string, error int")
    got, books = codes.compress_vectors(vectors, parts=4, entries=20)
    want, plain_books = plain_codes(vectors.collect(), 4, 20)
    assert sorted((str(r.id), r.codes, r.error) for r in got.collect()) == want
    assert books.tolist() == plain_books
    few, _ = codes.compress_vectors(vectors.where("vec_id < 3"), parts=4, entries=20)
    assert few.agg(F.count("id"), F.sum("error")).first() == (3, 0)
    assert codes.compress_vectors(vectors.limit(0))[0].count() == 0


def test_most_points_join_with_their_ball():
    dice = np.random.default_rng(3)
    centers = dice.integers(-4_000, 4_000, size=(12, 3))
    points = centers[dice.integers(0, 12, 4_000)] + dice.integers(-9, 9, size=(4_000, 3))
    tree = codes.build_tree(points)
    assert sorted(tree["order"].tolist()) == list(range(4_000))
    # Without its points, a tree can place only balls that one entry owns whole.
    _, _, owner = codes.walk_tree(tree, np.full_like(points, 10**6), centers)
    nearest = ((points[:, None] - centers) ** 2).sum(axis=-1).argmin(axis=1)
    assert (owner == nearest).mean() > 0.95
