"""Spelling variants: words one edit apart, grouped under the form that is far more frequent.

A word is a vector of letter counts. One inserted or deleted letter moves it by 1, one replaced letter by 2 (L1), so the
near words of a word lie in a small box around it. For each pair of word lengths a k-d tree splits the words by whether
they hold a letter, or hold it twice; a search skips every part whose bounding box is too far away, and what is left is
compared letter by letter.

Vectors are 64 bits: 32 letter classes (accented letters share them), each with one bit for "at least one" and one for
"at least two". The number of bits in which two words differ never exceeds their distance, so no near word is lost.

Tasks take parts of this. Lengths with very many words are first cut into cells by a few of those bits, each word
searching every cell that its box touches, and searching words are dealt into blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved

CELL = 1 << 17  # words that one tree holds, about
SEARCHES = 1 << 15  # words that search it in one task, about
LEAF = 64
#: A-Z in lower case and ASCII and Latin-1 letters as they are; any other character is a space.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def runs(text: str | None) -> list[bytes]:
    """The runs of letters of a text, in Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, n): how often each word of ``min_length`` letters or more stands in the whole texts of ``docs``.

    Words are in Latin-1. NULL texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update([w for w in runs(text.as_py()) if len(w) >= min_length])
                if len(counts) > 500_000:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    words = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def letter_bits(words: list[bytes]) -> np.ndarray:
    """The letter counts of each word as 64 bits."""
    out = np.zeros(len(words), np.uint64)
    for first in range(0, len(words), 1 << 16):
        part = words[first : first + (1 << 16)]
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        letters = np.repeat(np.arange(len(part)) * 32, sizes) + (np.frombuffer(b"".join(part), np.uint8) & 31)
        counts = np.bincount(letters, minlength=32 * len(part)).reshape(-1, 32)
        out[first : first + len(part)] = np.packbits(np.hstack([counts > 0, counts > 1]), axis=1).view("<u8").ravel()
    return out


def within(points: np.ndarray, searches: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (search, point) of all ``searches`` and ``points`` that differ in at most ``radius`` bits, in parts."""
    differ = np.bitwise_count
    parts = [(np.arange(len(points)), np.arange(len(searches)))]
    while parts:
        own, near = parts.pop()
        held = points[own]
        low, high = np.bitwise_and.reduce(held), np.bitwise_or.reduce(held)  # the bounding box
        near = near[differ(low & ~searches[near]) + differ(searches[near] & ~high) <= radius]
        if not len(near):
            continue
        if len(own) > LEAF and low != high:
            bits = np.unpackbits(held.view(np.uint8).reshape(-1, 8), axis=1)
            side = bits[:, np.argmin(np.abs(bits.sum(axis=0) - len(own) / 2))].astype(bool)
            parts += [(own[side], near), (own[~side], near)]
            continue
        step = max(1, (1 << 20) // len(own))
        for first in range(0, len(near), step):
            some = near[first : first + step]
            i, j = np.nonzero(differ(searches[some][:, None] ^ held) <= radius)
            yield some[i], own[j]


def one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one replaced letter or, if ``longer`` has one more, one inserted."""
    size = shorter.shape[1]
    if longer.shape[1] == size:
        return (longer != shorter).sum(axis=1) == 1
    before, after = longer[:, :size] != shorter, longer[:, 1:] != shorter
    first = np.where(before.any(axis=1), before.argmax(axis=1), size)
    last = np.where(after.any(axis=1), size - 1 - after[:, ::-1].argmax(axis=1), -1)
    return last < first


def letters_of(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def near_words(group: pa.Table) -> pa.Table:
    """Of one task's trees and searches: for each word, how many near words it met and the most frequent one.

    Words run by falling frequency and then by code point, so the best near word has the lowest number.
    """
    group = group.sort_by([("n", "descending"), ("word", "ascending")])
    words, times = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
    bits, role = group["bits"].to_numpy().view(np.uint64), group["role"].to_numpy()
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    points = np.flatnonzero(role == 0)
    for of, radius in ((1, 2), (2, 1)):
        searches = np.flatnonzero(role == of)
        if not len(points) or not len(searches):
            continue
        held, own = letters_of(words[points].tolist()), letters_of(words[searches].tolist())
        step = max(1, (1 << 23) // own.shape[1])
        for i, j in within(bits[points], bits[searches], radius):
            for first in range(0, len(i), step):
                a, b = i[first : first + step], j[first : first + step]
                near = one_edit_apart(own[a], held[b])
                a, b = searches[a[near]], points[b[near]]
                count += np.bincount(a, minlength=len(words))
                np.minimum.at(best, a, b)
                if of == 2:  # words of equal length search for themselves
                    count += np.bincount(b, minlength=len(words))
                    np.minimum.at(best, b, a)
    met = np.flatnonzero(count)
    forms = best[met]
    return pa.table(
        {"word": pa.array(words[met].tolist(), pa.binary()), "n_near": count[met],
         "form": pa.array(words[forms].tolist(), pa.binary()), "form_n": times[forms]}
    )


def planes(words: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """For word lengths with more than SEARCHES words: their number and the bits that cut them into cells.

    The bits are those that nearest half of the words have.
    """
    size = F.octet_length("word").alias("size")
    many = {r["size"]: r["count"] for r in words.groupBy(size).count().where(F.col("count") > SEARCHES).collect()}
    large = [k for k, n in many.items() if n > CELL]
    if not large:
        return {k: (n, []) for k, n in many.items()}
    shares = words.where(F.octet_length("word").isin(large)).groupBy(size).agg(
        *[F.avg(F.shiftrightunsigned("bits", b).bitwiseAND(1)).alias(str(b)) for b in range(64)]
    )
    cut = {}
    for r in shares.collect():
        cells = math.ceil(math.log2(many[r["size"]] / CELL))
        cut[r["size"]] = sorted(range(64), key=lambda b, r=r: (abs(r[str(b)] - 0.5), b))[:cells]
    return {k: (n, cut.get(k, [])) for k, n in many.items()}


def dealt(words: DataFrame) -> DataFrame:
    """``words`` (word, n, bits) copied to the trees that hold them (role 0) and search them.

    Words search among those of their own length (role 1) and among those with a letter less (role 2).
    """
    known = planes(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("word")).to_numpy()
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                for role, tree in ((0, size), (1, size), (2, size - 1)):
                    n, cuts = known.get(tree, (0, []))
                    more = known.get(tree + 1, (0, []))[0]
                    radius = (0, 2, 1)[role]
                    cell = np.zeros(len(rows), np.int64)
                    for i, b in enumerate(cuts):
                        cell |= (bits[rows] >> np.uint64(b) & np.uint64(1)).astype(np.int64) << i
                    d = len(cuts)
                    flips = [0] + [1 << i for i in range(d) if radius] + [
                        1 << i | 1 << j for i in range(d) for j in range(i) if radius == 2
                    ]
                    # As many blocks as the words that search one cell call for.
                    searching = (n * (1 + d + d * (d - 1) // 2) + more * (1 + d)) >> d
                    blocks = max(1, -(-searching // SEARCHES))
                    mixed = bits[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                    own = (mixed % np.uint64(blocks)).astype(np.int32)
                    for flip in flips:
                        for block in range(blocks) if role == 0 else (own,):
                            where = np.broadcast_to(np.int32(block), len(rows))
                            part = batch.take(pa.array(rows))
                            added = [np.full(len(rows), tree, np.int32), cell ^ flip, where, np.full(len(rows), role, np.int32)]
                            yield pa.RecordBatch.from_arrays(
                                [*part.columns, *map(pa.array, added)], [*part.schema.names, "tree", "cell", "block", "role"]
                            )

    return words.mapInArrow(deal, "word binary, n long, bits long, tree int, cell long, block int, role int")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of all rows of ``forms`` (word, form): the last form that following them leads to."""
    known = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:  # each round doubles the steps taken
        next_step = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = saved(
            known.join(next_step, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        if known.where("moved").isEmpty():
            return known.select("word", "root")
        known = known.drop("moved")


def group_variants(docs: DataFrame, min_length: int = 6, min_times: int = 5, ratio: int = 5) -> DataFrame:
    """Each word of the texts of ``docs`` with the far more frequent word that it is a variant of.

    Words are runs of ASCII and Latin-1 letters, A-Z in lower case, with ``min_length`` letters or more and at least
    ``min_times`` occurrences (``n``). Near words differ by one inserted, deleted or replaced letter; ``n_near`` counts
    them. ``form`` is the near word with the largest n, ties going to the first by code point, if that is at least
    ``ratio`` times the word's; ``form_n`` is its n, both NULL otherwise. ``root`` is where the forms lead to. Texts
    without such words, NULL or empty, add none; all other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = letter_bits(batch.column("word").to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits)], ["word", "n", "bits"])

    words = count_words(docs, min_length).where(F.col("n") >= min_times)
    words = saved(words.mapInArrow(encode, "word binary, n long, bits long"), "words")
    near = dealt(words).groupBy("tree", "cell", "block").applyInArrow(
        near_words, "word binary, n_near long, form binary, form_n long"
    )
    best = F.struct(-F.col("form_n"), F.col("form"))
    near = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min_by("form", best).alias("form"), F.max("form_n").alias("form_n")
    )
    more = F.col("form_n") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(more, F.col("form")).alias("form"), F.when(more, F.col("form_n")).alias("form_n"),
    )
    found = saved(found, "spelling-forms")
    text = lambda c: F.decode(F.col(c), "ISO-8859-1").alias(c)
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        text("word"), text("form"), F.decode(F.coalesce("root", "word"), "ISO-8859-1").alias("root"), "n", "n_near", "form_n"
    )
