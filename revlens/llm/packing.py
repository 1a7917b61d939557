"""Packing tokenised documents into fixed-length training sequences by bin completion.

Piece lengths are integers up to the sequence length, so all that packing needs is how many pieces have each length.
The driver solves that bounded problem: starting from the longest pieces it enumerates fillings of the room beside
them, leaves out dominated ones, and prunes by the waste that may still be added if the result is to beat the best
solution so far, which begins as best fit. A filling is repeated while pieces of its lengths last, so the plan has few
rows, and every piece looks up its sequence by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.numbering import numbered

PIECES = "doc_id long, piece int, start long, length long, ids binary"

Filling = tuple[tuple[int, int], ...]  # (length, how many), longest first


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Token ids of a byte-level BPE tokenizer file.

    A text that holds one of the file's special tokens, or white space so long that ``tiktoken`` runs out of stack, goes
    through the ``tokenizers`` library. All others take the same merges through ``tiktoken``, which gives the same ids
    several times faster.
    """

    LONG_SPACE = re.compile(r"\s{10000}")

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, definition: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        parsed, byte = json.loads(definition), byte_characters()
        self.special = [t["content"] for t in parsed["added_tokens"]]
        ranks = {
            bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in self.special
        }
        self.fast = tiktoken.Encoding("corpus", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_str(definition)

    def __call__(self, text: str) -> np.ndarray:
        if any(t in text for t in self.special) or len(text) >= 10_000 and self.LONG_SPACE.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """The token ids of each document's ``text`` and an ``end`` id, cut into pieces of ``capacity`` where longer.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library. Only a document's first piece
    may be shorter than ``capacity``. A NULL text counts as empty: its one piece holds the ``end`` id. ``ids`` are
    little-endian unsigned 32-bit numbers; ``start`` counts the document's ids before the piece.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(definition)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) < capacity:
                    cuts = [0, len(ids)]
                rows += [
                    (doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else None
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing over a histogram of lengths: fillings and how often each is used."""
    open_bins: dict[int, list[list]] = {}  # by room left: [lengths, how many bins]
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            room = next((r for r in range(size, capacity) if open_bins.get(r)), None)
            if room is None:
                each = min(capacity // size, left)
                bins = left // each
                open_bins.setdefault(capacity - each * size, []).append([((size, each),), bins])
                left -= each * bins
                continue
            group = open_bins[room][-1]
            each = min(room // size, left)
            bins = min(group[1], left // each)
            open_bins.setdefault(room - each * size, []).append([(*group[0], (size, each)), bins])
            group[1] -= bins
            left -= each * bins
            if not group[1]:
                open_bins[room].remove(group)
    return [(filling, bins) for groups in open_bins.values() for filling, bins in groups]


def dominated(filling: Filling, other: Filling) -> bool:
    """Whether the pieces of ``filling`` fit into the places of those of ``other``, which is then as good or better."""
    places = [size for size, n in other for _ in range(n)]
    for size, n in filling:
        for _ in range(n):
            at = min((i for i, place in enumerate(places) if place >= size), key=places.__getitem__, default=None)
            if at is None:
                return False
            places[at] -= size
    return True


def fillings(counts: np.ndarray, room: int, steps: int = 400) -> Iterator[Filling]:
    """The undominated ways to fill ``room``, least wasteful first.

    Every length is taken as often as fits, and any fewer times. Longer pieces are tried first. The search ends after
    ``steps`` nodes once it has found any filling.
    """
    sizes = np.flatnonzero(counts[: room + 1])[::-1]
    found: list[tuple[int, Filling]] = []
    stack: list[tuple[int, int, Filling]] = [(0, room, ())]
    visited = 0
    while stack and not (found and visited > steps):
        at, left, chosen = stack.pop()
        visited += 1
        at = max(at, int(np.searchsorted(-sizes, -left)))
        if at >= len(sizes):
            found.append((left, chosen))
            continue
        size = int(sizes[at])
        most = min(left // size, int(counts[size]))
        fewest = 0 if at + 1 < len(sizes) and visited <= steps else most
        for n in range(fewest, most + 1):
            stack.append((at + 1, left - n * size, (*chosen, (size, n)) if n else chosen))
    found.sort(key=lambda x: (x[0], sum(n for _, n in x[1])))
    given: list[Filling] = []
    for _, filling in found:
        if not any(dominated(filling, other) for other in given):
            given.append(filling)
            yield filling


def complete_bins(counts: np.ndarray, capacity: int, budget: int = 2_000) -> list[tuple[Filling, int]]:
    """Fillings that hold all pieces of a histogram of lengths, in as few bins as the search finds.

    Depth-first over the fillings of the longest remaining piece. A branch ends where its waste leaves no way to beat
    the best solution; the search ends at the bound of total length / capacity or after ``budget`` branches.
    """
    best = best_fit(counts, capacity)
    used = sum(n for _, n in best)
    total = int((np.arange(capacity + 1) * counts).sum())
    fewest = -(-total // capacity)
    path: list[tuple[np.ndarray, int, int, Iterator[Filling], int, int]] = []
    state: tuple | None = (counts.copy(), 0, 0)
    chosen: list[tuple[Filling, int]] = []
    while used > fewest and budget > 0:
        if state is not None:
            left, bins, waste = state
            longest = int(np.flatnonzero(left)[-1]) if left.any() else 0
            if not longest:
                best, used = list(chosen), bins
                options: Iterator[Filling] = iter(())
            else:
                others = left.copy()
                others[longest] -= 1
                options = fillings(others, capacity - longest)
            path.append((left, bins, waste, options, len(chosen), longest))
        if not path:
            break
        left, bins, waste, options, depth, longest = path[-1]
        del chosen[depth:]
        limit = (used - 1) * capacity - total
        if waste > limit:  # a better solution was found since
            path.pop()
            state = None
            continue
        filling = next(options, None)
        if filling is None:
            path.pop()
            state = None
            continue
        filling, budget = ((longest, 1), *filling), budget - 1
        need: dict[int, int] = {}
        for size, n in filling:
            need[size] = need.get(size, 0) + n
        times = min(int(left[size]) // n for size, n in need.items())
        spare = capacity - sum(size * n for size, n in need.items())
        if waste + spare * times > limit:
            times = (limit - waste) // spare
        if times <= 0:
            state = None
            continue
        after = left.copy()
        for size, n in need.items():
            after[size] -= n * times
        chosen.append((tuple(sorted(need.items(), reverse=True)), times))
        state = (after, bins + times, waste + spare * times)
    return best


def places(solution: list[tuple[Filling, int]]) -> list[tuple[int, ...]]:
    """Rows (length, first, last, each, sequence, offset): where the ``first``-th to ``last``-th piece of a length go.

    ``each`` consecutive pieces share a sequence; the first of them starts at ``offset``.
    """
    rows, given, sequence = [], {}, 0
    for filling, bins in solution:
        offset = 0
        for size, each in filling:
            first = given.get(size, 0)
            rows.append((size, first, first + each * bins - 1, each, sequence, offset))
            given[size] = first + each * bins
            offset += size * each
        sequence += bins
    return rows


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: whole pieces in sequences of at most ``capacity`` tokens.

    ``length`` must be from 1 to ``capacity``; all other columns are carried along, but for ``sequence_id``,
    ``offset``, ``class``, ``nth`` and ``task``, which are replaced. Pieces fill a sequence gapless from offset 0. An
    empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows, by_length = numbered(pieces, lambda b: b.column("length").to_numpy(), capacity + 1, "packing")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_length.collect():  # one number for each length
        counts[row["class"]] = row["n"]
    plan = rows.sparkSession.createDataFrame(
        places(complete_bins(counts, capacity)),
        "size int, first long, last long, each long, sequence long, at long",
    )
    inside = (F.col("class") == F.col("size")) & F.col("nth").between(F.col("first"), F.col("last"))
    nth = F.col("nth") - F.col("first")
    return rows.join(F.broadcast(plan), inside).select(
        *pieces.columns,
        (F.col("sequence") + F.expr("(nth - first) div each")).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
    )
