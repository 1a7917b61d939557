"""Removing long passages that an earlier document already holds.

A passage counts as repeated if it has at least ``length`` bytes and also stands in a document with a smaller id. The
search runs in steps that each keep the data spread out:

1. Documents are gathered in blocks of a few megabytes, written once.
2. Every string of ``length`` bytes has an anchor, the 16 bytes inside it with the smallest hash. Equal strings have
   equal anchors, so only stretches of text whose anchor occurs again can repeat. Each block sends the hashes of its
   anchors to be compared with those of other blocks.
3. Those stretches, each once per block, go to the place that their anchor names. There, equal stretches are joined,
   and the different ones form a text with a run-length index: of the suffix order, only the ends of runs in its
   Burrows-Wheeler transform are compared byte by byte. All other matching lengths follow from these, since inside a
   run a match is one byte shorter than that of the position before. Positions that match over ``length`` bytes form a
   class, whose smallest document keeps its copy.
4. The strings found are marked in their blocks, and what they cover is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from revlens.llm.storage import saved

ANCHOR = 16
END = 0xFF  # never part of UTF-8
NO_ID = np.iinfo(np.int64).max
BLOCKS = "block long, size long, rows binary, ids binary, ends binary, text binary"


def squeeze(content: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(content)


def unsqueeze(content: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(content)


def batch_of(schema: str, *columns: list) -> pa.RecordBatch:
    """A batch of the columns ``name type, ...`` of a schema text."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )


def blocks_of(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Documents in blocks: their other columns, ids, where each text ends, and all texts with an end byte each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, first, held = [], 0, 0
            for i, text in enumerate(batch.column("text")):
                texts.append((text.as_py() or "").encode("utf-8", "replace"))
                held += len(texts[-1]) + 1
                if held >= block_bytes or i == len(batch) - 1:
                    part = batch.slice(first, i + 1 - first)
                    rest = part.drop_columns(["text"])
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, rest.schema) as out:
                        out.write_batch(rest)
                    ids = part.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
                    ends = np.cumsum([len(t) + 1 for t in texts])
                    yield batch_of(
                        BLOCKS, [number], [held], [squeeze(sink.getvalue().to_pybytes())], [ids.tobytes()],
                        [ends.astype(np.int64).tobytes()], [squeeze(b"\xff".join([*texts, b""]))],
                    )
                    number, first, texts, held = number + 1, i + 1, [], 0

    return docs.mapInArrow(gather, BLOCKS)


def stretches(text: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: where the first begins, how many there are, the anchor's hash."""
    n = len(text) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = text + bytes(ANCHOR)
    low, high = (np.ndarray(len(text), "<u8", padded, o, (1,)) for o in (0, 8))
    mixed = (low * np.uint64(0x9E3779B97F4A7C15)) ^ ((high + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    # The smallest hash within each string, with its position below it: ties go to the left.
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(text), dtype=np.uint64)
    inside, width = length - ANCHOR + 1, 1
    while width * 2 <= inside:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < inside:
        least = np.minimum(least[: width - inside], least[inside - width :])
    anchor = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in ends.tolist():  # no string reaches over the end of its document
        anchor[max(0, end - length) : end] = -1
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, n])
    real = anchor[first] >= 0
    first, count = first[real], count[real]
    # Anchors have small hashes by choice, so these are mixed again to spread evenly.
    hashes = mixed[anchor[first]]
    return first, count, (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def place(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the positions that belong to it."""
    order = np.argsort(bucket, kind="stable")
    if len(order):
        starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
        for a, b in zip(starts, [*starts[1:], len(order)], strict=True):
            yield int(bucket[order[a]]), order[a:b]


def order_of(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys of at most ``bits`` bits, and the keys in it; with room for positions, by a plain sort."""
    room = np.uint64(max(1, len(key).bit_length()))
    if bits + int(room) > 64:
        order = np.argsort(key)
        return order, key[order]
    both = np.sort(key << room | np.arange(len(key), dtype=np.uint64))
    return (both & ((np.uint64(1) << room) - np.uint64(1))).astype(np.int64), both >> room


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the length of the sorted prefixes."""
    n, width = len(text), 5
    rank_bits = max(1, (n + 1).bit_length())
    key = np.ndarray(n, ">u8", text.tobytes() + bytes(8), 0, (1,)).astype(np.uint64) >> np.uint64(24)
    bits = 40
    while True:
        order, ordered = order_of(key, bits)
        ranks = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if width >= n or ranks[-1] == n - 1:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = ranks + 1
        key = rank << np.uint64(rank_bits)
        key[: n - width] |= rank[width:]
        width, bits = width * 2, 2 * rank_bits


def earliest(text: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each position, the smallest owner among those of all equal strings of ``length`` bytes."""
    n = len(text)
    order = suffix_order(text)
    before = np.where(order > 0, text[order - 1].astype(np.int16), -1)  # the Burrows-Wheeler transform
    heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
    # Matching lengths at the heads of runs, with the suffix before in the order.
    matched = np.zeros(len(heads), np.int64)
    padded = np.r_[text, np.zeros(8, np.uint8)].tobytes()
    words = np.ndarray(n, "<u8", padded, 0, (1,))
    active = np.flatnonzero(heads > 0)
    while len(active):
        a, b = order[heads[active]] + matched[active], order[heads[active] - 1] + matched[active]
        fits = np.maximum(a, b) < n
        active, a, b = active[fits], a[fits], b[fits]
        differ = words[a] ^ words[b]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        matched[active] += np.minimum(same, n - np.maximum(a, b))
        active = active[differ == 0]
    # Between heads, in text order, each position matches one byte less than the one before it.
    sampled = np.full(n, -1, np.int64)
    sampled[order[heads]] = order[heads]
    sampled = np.maximum.accumulate(sampled)
    at_head = np.zeros(n, np.int64)
    at_head[order[heads]] = matched
    long = at_head[sampled] - (np.arange(n) - sampled) >= length
    joined = long[order] & (sampled[order] >= 0)
    joined[0] = False
    classes = np.flatnonzero(~joined)
    smallest = np.minimum.reduceat(owner[order], classes)
    out = np.empty(n, owner.dtype)
    out[order] = np.repeat(smallest, np.diff(np.r_[classes, n]))
    return out


def parts_of(rows: np.ndarray, group: np.ndarray, sizes: np.ndarray, most: int = 500_000) -> Iterator[np.ndarray]:
    """``rows``, ordered by ``group``, in parts of whole groups with about ``most`` bytes."""
    if len(rows):
        part = np.cumsum(sizes[rows]) // most
        first = np.flatnonzero(np.r_[True, np.diff(group[rows]) != 0])
        cuts = first[np.r_[True, np.diff(part[first]) != 0]]
        yield from np.split(rows, cuts[1:])


FOUND = "block long, starts binary, strings binary"
ANCHORS = "bucket int, block long, hashes binary"
AGAIN = "block long, bucket int, hashes binary"
STRETCHES = "bucket int, block long, texts binary, sizes binary, hashes binary, starts binary, which binary, ids binary"


def array(content: bytes, kind: type | str) -> np.ndarray:
    return np.frombuffer(content, kind)


def repeated_strings(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """Per block, where strings begin that an earlier document holds: stretch starts and a bit for each string."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = stretches(unsqueeze(row["text"]), array(row["ends"], np.int64), length)[2]
                found = np.unique(found)
                parts = [(b, found[i].astype(np.uint32).tobytes()) for b, i in by_bucket(place(found, buckets))]
                if parts:
                    yield batch_of(ANCHORS, [p[0] for p in parts], [row["block"]] * len(parts), [p[1] for p in parts])

    def compare(group: pa.Table) -> pa.Table:
        """Hashes that more than one block has."""
        parts = [np.unique(array(h, np.uint32)) for h in group["hashes"].to_pylist()]
        values = np.concatenate(parts)
        order = np.argsort(values)
        same = values[order[1:]] == values[order[:-1]]
        again = np.zeros(len(values), bool)
        again[order] = np.r_[False, same] | np.r_[same, False]
        starts = np.cumsum([0, *map(len, parts)])
        own = [p[again[a : a + len(p)]].tobytes() for a, p in zip(starts, parts, strict=False)]
        return pa.Table.from_batches([batch_of(AGAIN, group["block"].to_pylist(), group["bucket"].to_pylist(), own)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, ends, ids = unsqueeze(row["text"]), array(row["ends"], np.int64), array(row["ids"], np.int64)
                first, count, hashes = stretches(text, ends, length)
                bucket = place(hashes, buckets)
                known = [
                    np.uint64(r["bucket"]) << np.uint64(32) | array(r["hashes"], np.uint32).astype(np.uint64)
                    for r in row["again"] or []
                ]
                own = bucket.astype(np.uint64) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
                _, which, times = np.unique(own, return_inverse=True, return_counts=True)
                again = (times > 1)[which]
                if known:
                    again |= np.isin(own, np.concatenate(known))
                first, count, hashes, bucket = first[again], count[again], hashes[again], bucket[again]
                doc = ids[np.searchsorted(ends, first, "right")] if len(first) else first
                for b, i in by_bucket(bucket):
                    distinct: dict[bytes, int] = {}
                    spans = zip(first[i].tolist(), (first[i] + count[i] + length - 1).tolist(), strict=True)
                    which = np.array([distinct.setdefault(text[a:z], len(distinct)) for a, z in spans], np.uint32)
                    hash_of = np.zeros(len(distinct), np.uint64)
                    hash_of[which] = hashes[i]
                    yield batch_of(
                        STRETCHES, [b], [row["block"]], [squeeze(b"".join(distinct))],
                        [np.array([len(d) for d in distinct], np.uint32).tobytes()], [hash_of.tobytes()],
                        [first[i].astype(np.uint32).tobytes()], [which.tobytes()],
                        [squeeze(doc.astype(np.int64)[i].tobytes())],
                    )

    def match(group: pa.Table) -> pa.Table:
        distinct: dict[bytes, int] = {}
        rows, hashes = group.to_pylist(), []
        for row in rows:
            at, own, texts = 0, [], unsqueeze(row["texts"])
            for size, value in zip(array(row["sizes"], np.uint32).tolist(), array(row["hashes"], np.uint64), strict=True):
                own.append(distinct.setdefault(texts[at : at + size], len(distinct)))
                if own[-1] == len(hashes):
                    hashes.append(value)
                at += size
            row["which"] = np.array(own, np.int64)[array(row["which"], np.uint32)]
            row["ids"] = array(unsqueeze(row["ids"]), np.int64)
            row["texts"] = None
        first = np.full(len(distinct), NO_ID)
        for row in rows:
            np.minimum.at(first, row["which"], row["ids"])
        sizes = np.array([len(t) for t in distinct])
        strings = np.zeros(len(distinct), np.uint64)  # a bit for each string of the first document that repeats
        _, which, times = np.unique(np.array(hashes), return_inverse=True, return_counts=True)
        several = np.flatnonzero((times > 1)[which])
        several = several[np.argsort(which[several], kind="stable")]
        texts = list(distinct)
        for several in parts_of(several, which, sizes):
            joined = np.frombuffer(b"\xff".join([*(texts[i] for i in several), b""]), np.uint8)
            starts = np.r_[0, np.cumsum(sizes[several] + 1)[:-1]]
            owner = np.repeat(first[several], sizes[several] + 1)
            covered = earliest(joined, owner, length) < owner
            for bit in range(length - ANCHOR + 1):
                has = sizes[several] - length >= bit
                strings[several[has]] |= covered[starts[has] + bit].astype(np.uint64) << np.uint64(bit)
        every = (np.uint64(1) << (sizes - length + 1).astype(np.uint64)) - np.uint64(1)
        out = []
        for row in rows:
            marks = np.where(row["ids"] > first[row["which"]], every[row["which"]], strings[row["which"]])
            some = marks > 0
            out.append((row["block"], array(row["starts"], np.uint32)[some].tobytes(), marks[some].tobytes()))
        return pa.Table.from_batches([batch_of(FOUND, *map(list, zip(*out, strict=True)))])

    again = blocks.select("block", "ends", "text").mapInArrow(anchors, ANCHORS).groupBy("bucket").applyInArrow(compare, AGAIN)
    again = again.groupBy("block").agg(F.collect_list(F.struct("bucket", "hashes")).alias("again"))
    candidates = blocks.join(again, "block", "left").mapInArrow(cut, STRETCHES)
    return candidates.groupBy("bucket").applyInArrow(match, FOUND)


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False, block_bytes: int = 1 << 21) -> DataFrame:
    """``docs`` without the bytes of each ``text`` that repeat ``length`` bytes or more of a document with a smaller id.

    Overlapping strings count, and all are judged on the text as given. ``text`` becomes the remaining UTF-8 bytes or,
    with ``as_text``, a string without the characters that a cut goes through. Added are ``n_bytes`` and ``n_removed``
    and ``n_spans``, the number of stretches removed; columns with these names are replaced. NULL counts as empty.
    Rows without a doc_id come after all others; rows with equal ids don't repeat each other. ``length`` is from 17 to
    78 bytes.

    The search is part of the returned plan: write the result before using it more than once.
    """
    if not ANCHOR < length < ANCHOR + 63:
        raise ValueError("length must be from 17 to 78 bytes")
    added = ["n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added).withColumn("text", F.col("text").cast("string"))
    blocks = saved(blocks_of(docs, block_bytes), "text-blocks")
    spark = docs.sparkSession
    size = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size >> 25, 1)
    found = repeated_strings(blocks, length, buckets)
    found = found.groupBy("block").agg(F.collect_list(F.struct("starts", "strings")).alias("found"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = np.frombuffer(unsqueeze(row["text"]), np.uint8)
                begins = np.zeros(len(text) + 1, np.int32)
                for part in row["found"] or []:
                    starts, strings = array(part["starts"], np.uint32).astype(np.int64), array(part["strings"], np.uint64)
                    for bit in range(length - ANCHOR + 1):
                        begins[starts[(strings >> np.uint64(bit) & np.uint64(1)).astype(bool)] + bit] = 1
                covering = np.cumsum(begins)[:-1]
                covering[length:] -= covering[:-length].copy()
                gone = covering > 0
                opens = gone & ~np.r_[False, gone[:-1]]
                ends = array(row["ends"], np.int64)
                starts = np.r_[0, ends[:-1]]
                removed, spans = (np.r_[0, np.cumsum(x)] for x in (gone, opens))
                kept = [text[a : b - 1][~gone[a : b - 1]].tobytes() for a, b in zip(starts, ends, strict=True)]
                if as_text:
                    kept = [k.decode("utf-8", "ignore") for k in kept]
                rest = pa.ipc.open_stream(unsqueeze(row["rows"])).read_all().combine_chunks().to_batches()[0]
                new = {
                    "text": pa.array(kept, pa.string() if as_text else pa.binary()),
                    "n_bytes": pa.array(ends - starts - 1),
                    "n_removed": pa.array(removed[ends] - removed[starts]),
                    "n_spans": pa.array(spans[ends] - spans[starts]),
                }
                columns = [new[c] if c in new else rest.column(c) for c in schema.names]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    kind = StringType() if as_text else BinaryType()
    fields = [StructField("text", kind) if f.name == "text" else f for f in docs.schema.fields]
    schema = StructType([*fields, *[StructField(name, LongType()) for name in added]])
    # The same columns and key as in the search, so that Spark shuffles the blocks once for both joins.
    return blocks.join(found, "block", "left").mapInArrow(clean, schema)
