"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

The binary Golay code puts every 23-bit word within three bits of exactly one codeword. Two words that differ in one
bit therefore decode to the same codeword, or each lies four bits from the other's. A 64-bit fingerprint is cut into
three segments. If two fingerprints differ in at most three bits, then one segment is equal and another differs in at
most one bit, or each of the three differs in exactly one. So keys are made of one segment and the codeword of another,
and of the codewords of all three; where one side of the join takes the nearest codeword of a segment, the other takes
all nearby ones. Keys have 33 bits or more, so unrelated fingerprints rarely meet. Candidates are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components, contracted
from revlens.llm.storage import saved

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MOST_BITS = 3


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: each bit is the majority among the XXH64 values of its word shingles.

    A-Z count as a-z; words are separated by ASCII white space. A text of fewer words is one shingle; one of no words
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the code's generator; 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def near_errors() -> np.ndarray:
    """By syndrome, the errors that lead to nearby codewords: the nearest, then five others if that is three bits off.

    Two words one bit apart share their nearest codeword unless it is three bits from both; only then are codewords
    four bits away needed.
    """
    single = 1 << np.arange(23)
    table = np.zeros((2048, 6), np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([single[list(c)].sum() for c in combinations(range(23), weight)], np.int64)
        for error, at in zip(errors.tolist(), syndrome(errors).tolist(), strict=True):
            if weight < 4 or int(table[at, 0]).bit_count() == 3:
                table[at, filled[at]] = error
                filled[at] += 1
    for column in range(1, 6):
        table[:, column] = np.where(filled > column, table[:, column], -1)
    return table


def combined(tag: int, parts: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every choice of one value from each part; parts are (values by row, bits), -1 marks no value."""
    keys = np.full((len(parts[0][0]), 1), tag, np.int64)
    for values, bits in parts:
        known = (keys[:, :, None] >= 0) & (values[:, None, :] >= 0)
        keys = np.where(known, keys[:, :, None] << bits | values[:, None, :], -1).reshape(len(values), -1)
    row, column = np.nonzero(keys >= 0)
    return row, keys[row, column]


def fuzzy_keys(prints: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """(row, key) for either side of the join; fingerprints within three bits meet in at least one key."""
    errors, same, near, nearest = near_errors(), [], [], []
    for first, width in SEGMENTS:
        segment = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)[:, None]
        word = segment << (23 - width)
        error = errors[syndrome(word[:, 0])]
        codes = np.where(error >= 0, (word ^ error) >> 11, -1)
        same.append((segment, width))
        near.append((codes, 12))
        nearest.append((codes[:, :1], 12))
    sides: tuple[list, list] = ([], [])
    for tag, (equal, other) in enumerate(permutations(range(3), 2)):
        for side in (0, 1):
            codes = near if (equal < other) == (side == 0) else nearest
            sides[side].append(combined(tag, [same[equal], codes[other]]))
    sides[0].append(combined(6, [near[0], near[1], nearest[2]]))
    sides[1].append(combined(6, [nearest[0], nearest[1], near[2]]))
    left, right = ([np.concatenate(x) for x in zip(*side, strict=True)] for side in sides)
    return tuple(left), tuple(right)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def links(classes: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``bits`` bits, from distinct (id, fingerprint) rows.

    Links within a batch are reduced to those that join the same ids into the same groups.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"the code finds fingerprints within {MOST_BITS} bits, not {bits}")

    def keys(side: int):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, key = fuzzy_keys(batch.column(1).to_numpy().view(np.uint64))[side]
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(key)], ["id", "fp", "key"])

        return classes.select("id", "fingerprint").mapInArrow(scan, "id long, fp long, key long")

    left, right = keys(0).alias("l"), keys(1).alias("r")
    close = (F.col("l.fp") < F.col("r.fp")) & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= bits)
    # Each row has dozens of keys, of which Spark's size estimates know nothing: it would send one side to every task.
    pairs = left.join(right.hint("merge"), (F.col("l.key") == F.col("r.key")) & close)
    return contracted(pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    The component_id is the smallest doc_id that can be reached over fingerprints at most ``bits`` bits apart. Equal
    fingerprints are joined before any search, so copies cost one row each. NULL and empty texts share fingerprint 0.
    Rows without a doc_id get the component of their fingerprint, NULL if no row of it has an id. Repeated rows stay.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    classes = saved(classes, "fingerprint-classes")
    groups = components(links(classes.where("id is not null"), bits))
    known = classes.join(groups, "id", "left")
    known = known.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
