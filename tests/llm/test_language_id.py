"""Language identification: sums over segmentations against listing them all, and accuracy on held-out documents."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest

from widetab.llm.language_id import PieceTree, Speller, learn_languages, lots, predict_language, vocabulary

PIECES = ["▁", "▁a", "a", "ab", "b", "bab", "ba"]


def segmentations(text):
    """All ways to cut ``text`` into pieces; a character that is no piece stands alone."""
    if not text:
        yield []
    for k in range(1, len(text) + 1):
        if text[:k] in PIECES or k == 1:
            for rest in segmentations(text[k:]):
                yield [PIECES.index(text[:k]) if text[:k] in PIECES else len(PIECES), *rest]


def test_all_segmentations_count():
    draw = np.random.default_rng(1)
    speller = Speller(PieceTree.of(PIECES), draw.dirichlet(np.ones(len(PIECES) + 1), 3).T)
    words, counts = ["a", "babab", "xab", "abba", "é"], draw.integers(0, 5, (5, 3))
    used = np.zeros_like(speller.p)
    for word, score, times in zip(words, speller.score(words), counts, strict=True):
        ways = list(segmentations("▁" + word))
        chances = np.array([speller.p[way].prod(0) for way in ways])
        assert score == pytest.approx(np.log(chances.sum(0)))
        for way, chance in zip(ways, chances / chances.sum(0), strict=True):
            np.add.at(used, way, chance * times)
    found = speller.expected(words * 3, np.repeat(np.arange(3), len(words)), counts.T.ravel())
    assert found == pytest.approx(used)


def test_lots_cover_all_words():
    words = ["x" * 30_000] * 9 + ["y"] * 5 + ["z" * 250_000, "a"]
    assert [w for lot in lots(words) for w in words[lot]] == words and list(lots([])) == []


@pytest.fixture(scope="module")
def pieces():
    return vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def test_held_out_accuracy(spark, data_dir, pieces):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = learn_languages(docs.filter("doc_id % 3 > 0"), pieces)
    right = predict_language(docs.filter("doc_id % 3 = 0"), model).join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.98


def test_odd_texts(spark, pieces):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (2, "der Hund und die Katze", "de", "x"), (3, None, "en", "x"), (4, "the", None, "x"),
            (5, " 12 ²½ _", "de", "x"), (6, "Hund" * 50_000, None, "x"), (None, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = learn_languages(docs, pieces)
    found = [(r.doc_id, r.lang_pred) for r in predict_language(docs, model).collect()]
    assert sorted(found, key=str) == sorted([(1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "en"), (5, "und"), (6, "de"), (None, "und")], key=str)
    empty = learn_languages(docs.limit(0), pieces)
    assert [(r.lang_pred, r.score) for r in predict_language(docs, empty).collect()] == [("und", 0.0)] * len(rows)
    assert predict_language(docs.limit(0), model).count() == 0
