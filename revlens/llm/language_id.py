"""Language identification by unigram models over the pieces of a public vocabulary, whatever the segmentation.

A text in a language is a run of words, and a word a run of pieces, each with a probability of that language. A word can
be cut into pieces in many ways; its probability is the sum over all of them, which a forward pass adds up from left to
right. Piece probabilities are learnt by expectation maximisation: a backward pass gives how often each piece is
expected in the words of the training texts, over all ways to cut them, and these counts are the next probabilities.
Letters that no piece holds count as one further piece.

All passes run over many words of one length at once. Substrings are looked up by a rolling hash, which grows by one
letter at a time.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved

START = "▁"  # the vocabulary's mark of a word's beginning
LONGEST = 32  # letters of a word; longer ones are cut
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}")
PIECE = 16  # letters of the longest piece in common vocabularies, its mark included
LEAST = 1e-9  # the smallest probability of a piece, whose power of a whole word's letters is still above 0
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    return WORD.findall((text or "").lower())


def piece_hashes(path: str) -> np.ndarray:
    """Sorted hashes of the pieces of a sentencepiece vocabulary that consist of letters, with or without START."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    pieces = [p for p in pieces if len(p) <= PIECE and WORD.fullmatch(p.removeprefix(START))] + [START]
    return np.unique(np.array([rolling(np.array([[ord(c) for c in p]], np.uint64))[0] for p in pieces]))


def rolling(letters: np.ndarray) -> np.ndarray:
    """A hash of each row."""
    value = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        value = longer(value, column)
    return value


def longer(value: np.ndarray, letter: np.ndarray) -> np.ndarray:
    return (value + letter + np.uint64(1)) * FACTOR


@dataclass
class Model:
    """Piece probabilities by language; the last row is for single letters that are no piece."""

    languages: list[str]
    pieces: np.ndarray  # hashes
    chances: np.ndarray = field(repr=False)  # by piece and language

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)  # by the first bits of a hash, whether any piece has them
        self.maybe[self.pieces >> np.uint64(44)] = True

    def cuts(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces): which of ``words``, all of one length and marked by START, have a piece there."""
        letters = "".join(words).encode("utf-32-le", "surrogatepass")
        letters = np.frombuffer(letters, "<u4").reshape(len(words), -1).T.astype(np.uint64)
        letters = np.vstack([np.full(len(words), ord(START), np.uint64), letters])
        size = len(letters)
        for start in range(size):
            value = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(size, start + PIECE) + 1):
                value = longer(value, letters[end - 1])
                rows = np.flatnonzero(self.maybe.take((value >> np.uint64(44)).view(np.int64)))
                at = np.searchsorted(self.pieces, value[rows])
                same = self.pieces.take(at, mode="clip") == value[rows]
                rows, found = rows[same], at[same]
                if end == start + 1 and len(rows) < len(words):
                    missing = np.setdiff1d(np.arange(len(words)), rows)
                    rows, found = np.r_[rows, missing], np.r_[found, np.full(len(missing), len(self.pieces))]
                if len(rows):
                    yield start, end, rows, found

    def log_chances(self, words: list[str]) -> np.ndarray:
        """The log probability of each word, all of one length, in each language, over all ways to cut it."""
        size = len(words[0]) + 1
        sums = np.zeros((size + 1, len(words), len(self.languages)))
        sums[0] = 1
        for start, end, rows, found in self.cuts(words):
            sums[end, rows] += sums[start, rows] * self.chances[found]
        return np.log(sums[size])

    def expected(self, words: list[str], times: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words`` of one length, each in its own language: a row per language."""
        size, n = len(words[0]) + 1, len(words)
        cuts = [(s, e, rows, found, self.chances[found, language[rows]]) for s, e, rows, found in self.cuts(words)]
        forward, backward = np.zeros((size + 1, n)), np.zeros((size + 1, n))
        forward[0] = backward[size] = 1
        for start, end, rows, _, chance in cuts:
            forward[end, rows] += forward[start, rows] * chance
        counts = np.zeros(self.chances.size)
        for start, end, rows, found, chance in reversed(cuts):
            onward = chance * backward[end, rows]
            backward[start, rows] += onward
            share = forward[start, rows] * onward / forward[size, rows] * times[rows]
            counts += np.bincount(found * len(self.languages) + language[rows], share, len(counts))
        return counts.reshape(self.chances.shape).T


def by_length(words: list[str], most: int = 1 << 14) -> Iterator[np.ndarray]:
    """Numbers of ``words`` of equal length, so many at a time that all passes fit in memory."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        step = max(1, most * 8 // max(8, int(sizes[own[0]]))) if len(own) else 1
        yield from (own[i : i + step] for i in range(0, len(own), step))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, times) over the whole texts of ``docs`` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                for word, n in Counter(words_of(text.as_py())).items():
                    counts[lang, word] += n
                if len(counts) > 500_000:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array([k[i] for k in counts], pa.string()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(list(counts.values()), pa.int64())], ["lang", "word", "times"])

    rows = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    words = rows.mapInArrow(count, "lang string, word string, times long")
    return saved(words.groupBy("lang", "word").agg(F.sum("times").alias("times")), "words-by-language")


def fit(docs: DataFrame, vocabulary: str, rounds: int = 2, prior: float = 0.01) -> Model:
    """Piece probabilities of every ``lang`` in ``docs`` (text, lang), learnt from all words in ``rounds`` passes.

    ``prior`` is added to every piece's count. The model holds pieces x languages, so languages must be few.
    """
    words = count_words(docs)
    languages = [r["lang"] for r in words.select("lang").distinct().orderBy("lang").collect()]
    pieces = piece_hashes(vocabulary)
    model = Model(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    number = {lang: i for i, lang in enumerate(languages)}
    for _ in range(rounds if languages else 0):

        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(model.chances.T.shape)
            for batch in batches:
                words, times = batch.column("word").to_pylist(), batch.column("times").to_numpy().astype(float)
                language = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
                for own in by_length(words):
                    counts += model.expected([words[i] for i in own], times[own], language[own])
            language, piece = np.nonzero(counts)
            columns = [pa.array(x) for x in (language, piece, counts[language, piece])]
            yield pa.RecordBatch.from_arrays(columns, ["language", "piece", "times"])

        found = words.mapInArrow(expect, "language long, piece long, times double").groupBy("language", "piece")
        found = found.agg(F.sum("times").alias("times")).toArrow()
        counts = np.full(model.chances.shape, prior)
        counts[found["piece"].to_numpy(), found["language"].to_numpy()] += found["times"].to_numpy()
        model = Model(languages, pieces, np.maximum(counts / counts.sum(axis=0), LEAST))
    return model


class Known:
    """Log probabilities of the words met so far; all are forgotten once they fill too much memory."""

    def __init__(self, model: Model, most: int = 4_000_000) -> None:
        self.model, self.most = model, most // max(1, len(model.languages))
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.table = np.zeros((1 << 12, len(self.model.languages)))

    def rows(self, words: list[str]) -> np.ndarray:
        """One row of log probabilities per word."""
        new = list(set(words).difference(self.number))
        if len(self.number) + len(new) > self.most:
            self.clear()
            new = list(set(words))
        first = len(self.number)
        while first + len(new) > len(self.table):
            self.table = np.vstack([self.table, np.zeros_like(self.table)])
        for own in by_length(new):
            self.table[first + own] = self.model.log_chances([new[i] for i in own])
        self.number.update(zip(new, range(first, first + len(new)), strict=True))
        return self.table[np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))]


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and its probability ``score`` by :class:`Model`."""
    docs = docs.drop("lang_pred", "score")
    others = [f for f in docs.schema.fields if f.name != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(model)
        for whole in batches:
            for first in range(0, len(whole), 200):
                batch = whole.slice(first, 200)
                texts = [words_of(t.as_py()) for t in batch.column("text")]
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                some = [i for i, words in enumerate(texts) if words and model.languages]
                if some:
                    sums = np.add.reduceat(
                        known.rows([w for i in some for w in texts[i]]), np.r_[0, np.cumsum([len(texts[i]) for i in some])[:-1]]
                    )
                    chances = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best = chances.argmax(axis=1)
                    scores[some] = chances.max(axis=1) / chances.sum(axis=1)
                    for i, b in zip(some, best.tolist(), strict=True):
                        names[i] = model.languages[b]
                columns = [*(batch.column(f.name) for f in others), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in others), "lang_pred", "score"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(scan, f"{kept}, lang_pred string, score double")


def identify(docs: DataFrame, vocabulary: str | None = None, parts: int = 4, held_out: int = 2) -> DataFrame:
    """doc_id, ``held_out``, ``lang_pred`` and ``score`` for every row of ``docs`` (doc_id, text, lang).

    The models learn from the rows with a ``lang`` whose crc32(doc_id) modulo ``parts`` is not ``held_out``; only the
    text enters a prediction. ``vocabulary`` is a sentencepiece file and defaults to ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names. Texts without letters, NULL or empty, are ``und`` with score 0, and so is every text
    if no row has a language. Equally likely languages go by name. Every row gives one row.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), "lang", (key % parts == held_out).alias("held_out")
    )
    model = fit(docs.where("not held_out and lang is not null").select("text", "lang"), vocabulary)
    return predict(docs.drop("lang"), model)
