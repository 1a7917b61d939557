"""Finding benchmark passages in training text with suffix arrays.

Words are numbered by the benchmark's vocabulary; any other word ends a possible match. Each shard of documents sorts
the suffixes that can hold a match, every benchmark suffix is looked up in that order by binary search, and hits that
continue each other are joined to the longest verbatim match with its place in document and item.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes to words: A-Z become a-z; digits, a-z and all bytes of characters outside ASCII stay; the rest is space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
FIELDS = ("start", "length", "item", "item_start")
MATCH = pa.struct([(n, pa.int64()) for n in FIELDS])
MATCHES = "array<struct<start: long, length: long, item: long, item_start: long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Items:
    """The suffixes of a block of benchmark items, as search keys of ``window`` word numbers."""

    def __init__(self, items: list[tuple[int, str | None]], window: int) -> None:
        self.window, self.vocabulary, keys, self.places = window, {}, {}, []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                key = keys.setdefault(tuple(words[at : at + size]), len(keys))
                self.places.append((key, item, at))
        self.places = np.array(sorted(self.places), np.int64).reshape(-1, 3)
        self.sizes = np.array([len(k) for k in keys], np.int64)
        low, high = (np.full((len(keys), window), fill, ">u4") for fill in (0, 0xFFFFFFFF))
        for i, key in enumerate(keys):
            low[i, : len(key)] = high[i, : len(key)] = key
        self.low, self.high = (x.view(f"S{4 * window}").ravel() for x in (low, high))

    def find(self, text: np.ndarray) -> np.ndarray:
        """All longest matches in ``text``, word numbers with 0 for others: rows of start, length, item, item start."""
        nothing = np.zeros((0, 4), np.int64)
        if not len(self.sizes) or not text.any():
            return nothing
        stops = np.flatnonzero(np.r_[text, 0] == 0)
        room = stops[np.searchsorted(stops, np.arange(len(text)))] - np.arange(len(text))
        suffixes = np.flatnonzero(room >= self.sizes.min())
        if not len(suffixes):
            return nothing
        steps = np.arange(self.window)
        keys = np.r_[text, np.zeros(self.window, text.dtype)][suffixes[:, None] + steps]
        keys = np.where(steps < room[suffixes, None], keys, 0).astype(">u4").view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        first, last = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, "right")
        # From search keys to the items that hold them, then to each place in the text.
        key, item, item_start = self.places.T
        n = last[key] - first[key]
        at = np.repeat(first[key], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start, size = suffixes[at], np.repeat(self.sizes[key], n)
        item, item_start = np.repeat(item, n), np.repeat(item_start, n)
        order = np.lexsort((start, start - item_start, item))
        start, size, item, item_start = start[order], size[order], item[order], item_start[order]
        shift = start - item_start
        opens = np.flatnonzero(
            np.r_[True, (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] != start[:-1] + 1)][: len(start)]
        )
        closes = np.r_[opens[1:], len(start)][: len(opens)] - 1
        return np.stack([start[opens], start[closes] + size[closes] - start[opens], item[opens], item_start[opens]], 1)


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_words: int = 1 << 20, block_bytes: int = 1 << 25
) -> DataFrame:
    """``docs`` with ``n_words`` and the longest verbatim ``matches`` of ``text`` with the benchmark (item_id, text).

    A match has at least ``window`` words, or all words of a shorter item. NULL and empty texts have no words and no
    matches. All rows and other columns are carried along; columns called ``n_words`` or ``matches`` are replaced.
    Items without an id still match, with a NULL item. Each task holds one block of the benchmark, of about
    ``block_bytes`` of text; a larger benchmark is searched block after block.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    none = F.expr(f"cast(array() as {MATCHES})")
    rows = docs.drop("n_words", "matches").withColumn("n_words", F.lit(0).cast("long")).withColumn("matches", none)
    for b in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).select(F.col("item_id").cast("long"), "text")
        items = [(-1 if i is None else i, text) for i, text in own.collect()]

        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = Items(items, window)
            for batch in batches:
                texts, matches = batch.column("text"), batch.column("matches").to_pylist()
                counts, shard, starts, held = np.zeros(len(batch), np.int64), [], [], 0
                for i in range(len(batch)):
                    words = words_of(texts[i].as_py())
                    counts[i] = len(words)
                    starts.append(held)
                    shard.append(np.fromiter(map(index.vocabulary.get, words, repeat(0)), np.uint32, len(words)))
                    shard.append(np.zeros(1, np.uint32))
                    held += len(words) + 1
                    if held >= shard_words or i == len(batch) - 1:
                        for start, length, item, item_start in index.find(np.concatenate(shard)).tolist():
                            doc = int(np.searchsorted(starts, start, "right")) - 1
                            found = (start - starts[doc], length, None if item < 0 else item, item_start)
                            matches[i + 1 - len(starts) + doc].append(dict(zip(FIELDS, found, strict=True)))
                        shard, starts, held = [], [], 0
                added = [pa.array(counts), pa.array(matches, pa.list_(MATCH))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], batch.schema.names)

        rows = rows.mapInArrow(search, rows.schema)
    return rows


def matched_words(matches: str = "matches") -> Column:
    """How many words of a document its matches cover, overlaps counted once."""
    return F.expr(
        f"aggregate(array_sort({matches}), named_struct('stop', 0L, 'n', 0L), (a, m) -> named_struct("
        "'stop', greatest(a.stop, m.start + m.length), "
        "'n', a.n + greatest(0L, m.start + m.length - greatest(a.stop, m.start))), a -> a.n)"
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; see :func:`find_matches`."""
    return find_matches(docs, benchmark, window).where(F.size("matches") == 0).select(*docs.columns)
