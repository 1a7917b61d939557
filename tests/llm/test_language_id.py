"""Language identification: word probabilities against every segmentation, and languages of texts never learnt from."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from revlens.llm import language_id
from revlens.llm.language_id import START, Model
from revlens.sources.tables import read_table
from tests.conftest import data_dir

PIECES = [START, START + "a", "a", "ab", "b", "ba", "aba", START + "ba"]


def hashed(piece: str) -> int:
    return int(language_id.rolling(np.array([[ord(c) for c in piece]], np.uint64))[0])


@pytest.fixture()
def model() -> Model:
    hashes = np.unique(np.array([hashed(p) for p in PIECES], np.uint64))
    chances = np.random.default_rng(4).uniform(0.01, 0.2, (len(PIECES) + 1, 2))
    return Model(["de", "en"], hashes, chances)


def segmentations(word: str) -> list[list[str]]:
    """All ways to cut a word into pieces or single letters."""
    if not word:
        return [[]]
    heads = [word[:n] for n in range(1, len(word) + 1) if word[:n] in PIECES or n == 1]
    return [[h, *rest] for h in heads for rest in segmentations(word[len(h) :])]


def row(model: Model, piece: str) -> int:
    return int(np.searchsorted(model.pieces, hashed(piece))) if piece in PIECES else len(PIECES)


def test_words_sum_over_all_segmentations(model):
    words = ["abab", "bbba", "xaba", "baab"]
    found = model.log_chances(words)
    for word, own in zip(words, found, strict=True):
        ways = [np.prod([model.chances[row(model, p)] for p in cut], axis=0) for cut in segmentations(START + word)]
        assert np.allclose(np.exp(own), np.sum(ways, axis=0))


def test_expected_pieces_weigh_segmentations(model):
    words, times, language = ["abab", "xaba"], np.array([3.0, 2.0]), np.array([0, 1])
    plain = np.zeros((2, len(PIECES) + 1))
    for word, n, lang in zip(words, times, language, strict=True):
        cuts = segmentations(START + word)
        ways = np.array([np.prod([model.chances[row(model, p), lang] for p in cut]) for cut in cuts])
        for cut, share in zip(cuts, ways / ways.sum(), strict=True):
            for piece, k in Counter(cut).items():
                plain[lang, row(model, piece)] += n * share * k
    assert np.allclose(model.expected(words, times, language), plain)


def test_known_words_survive_forgetting(model):
    known = language_id.Known(model, most=8)
    for words in (["ab", "a", "ab"], ["b", "ba", "bab"], ["ab", "b"]):
        assert np.allclose(known.rows(words), np.vstack([model.log_chances([w]) for w in words]))


def test_held_out_documents(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    found = language_id.identify(docs).join(docs.select("doc_id", "lang"), "doc_id")
    own = [r for r in found.collect() if r.held_out]
    assert len(own) > 100
    assert np.mean([r.lang == r.lang_pred for r in own]) > 0.97


def test_odd_texts(spark):
    texts = ["the cat", "die Katze", None, "", "12 + 3!", "word" * 30_000, "the cat", "Привет", "猫" * 100]
    rows = [(i if i else None, t, lang, i) for i, (t, lang) in enumerate(zip(texts, ["en", "de", "en", "de"] + [None] * 5, strict=True))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = language_id.identify(df, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "de", "und") for r in found)
    assert {i for i, r in by_id.items() if r.lang_pred == "und"} == {2, 3, 4}


def test_without_languages_all_is_undetermined(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.identify(df).collect()] == [(1, False, "und", 0.0)]
    assert language_id.identify(df.where("false")).collect() == []
