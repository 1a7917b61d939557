"""A hashed maximum-entropy language model with a class-factored softmax.

The most frequent tokens are dealt into classes; all others form one more class. A token's probability is that of its
class times that of the token within it. Both are softmax models over hashed features of the tokens before it: each
of the last few at its distance (skip features) and the last two together (n-gram). Every token counts as context,
however rare, and the classes and weights grow with the vocabulary. Tokens of the last class follow their smoothed
frequency. Weights start at the frequencies and learn by gradient steps on all parts of the training
texts at once; after each round the parts' weights are averaged in slices, written to the shared folder and fetched from
there by each machine, so that they never pass through the driver's memory.

Rare tokens are too many to send to every task. A task therefore reports the rare tokens of its documents, and their
frequencies come from a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved, sent_to_executors

DISTANCES = (1, 2, 3, 4)
END = b"\n"  # white space, so never a word
COMMON = 1 << 17  # tokens whose counts every task holds
RANK = (1 << 18) - 1  # the bits of a token's number that hold its rank; the others are a hash of its text
HALF = (1 << 32) - 1
MIX = 0x1E3779B97F4A7C15
BLOCK = 1 << 10  # rows of weights that are worked on together
SLICE = 1 << 17  # weights that are averaged together, apart from all others
FILE = 1 << 21  # weights in a file, about
SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, chance double, "
    "rare array<struct<token: long, times: long>>"
)


def tokens_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct tokens of ``texts``, which of these each token is, text after text, and how many tokens each text has.

    Tokens are words between ASCII white space, A-Z in lower case, and an end token after each text.
    """
    lower = pc.binary_join_element_wise(pc.ascii_lower(texts), " ", "", null_handling="replace", null_replacement="")
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(lower))  # the space at the end leaves an empty last word
    words = split.flatten().dictionary_encode()
    distinct = [word or END for word in words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()]
    return distinct, words.indices.to_numpy(), pc.list_value_length(split).to_numpy()


def keys_of(tokens: list[bytes]) -> np.ndarray:
    """64 bits that stand for each token; two of a billion tokens share them with a chance of about 3 %."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)).view(np.int64)


def key_of(token: bytes) -> int:
    return int(keys_of([token])[0])


def rare_tokens(tokens: list[bytes], bounds: np.ndarray) -> pa.ListArray:
    """Key and count of each text's distinct ``tokens``; text i has those from ``bounds[i]`` up to the next bound."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = keys_of(tokens)
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)])
    times = np.diff(first, append=len(keys))
    counted = pa.StructArray.from_arrays([pa.array(keys[first]), pa.array(times)], ["token", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds), pa.int32()), counted)


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, times) over all rows of ``docs``, written once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct, which, _ = tokens_of(batch.column("text"))
            columns = [pa.array(keys_of(distinct)), pa.array(np.bincount(which, minlength=len(distinct)))]
            yield pa.RecordBatch.from_arrays(columns, ["token", "times"])

    counted = docs.select("text").mapInArrow(count, "token long, times long")
    return saved(counted.groupBy("token").agg(F.sum("times").alias("times")), "token-counts")


def sizes_for(vocabulary: int) -> tuple[int, int]:
    """How many classes of frequent tokens, with as many tokens each, and how many rows of weights.

    Both grow more slowly than the vocabulary, since every task that learns holds all weights.
    """
    return max(32, math.ceil(vocabulary**0.25)), max(1 << 13, math.ceil(64 * vocabulary**0.5))


def softmax(z: np.ndarray) -> np.ndarray:
    """Probabilities by row, in place. The bounds, far beyond trained weights, keep sums of single-precision powers finite."""
    np.exp(np.clip(z, -80, 80, out=z), out=z)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    return z


def chances_of(bias: np.ndarray, table: np.ndarray, rows: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
    """Softmax over the sum of the rows of ``table`` that each feature selects and ``bias``, or its rows ``own``.

    Positions are taken in blocks that stay in the processor's cache.
    """
    z = np.empty((rows.shape[1], table.shape[1]), table.dtype)
    taken = np.empty((min(len(z), BLOCK), z.shape[1]), z.dtype)
    for start in range(0, len(z), BLOCK):
        block = z[start : start + BLOCK]
        block[:] = bias if own is None else bias.take(own[start : start + BLOCK], axis=0)
        for f in rows[:, start : start + BLOCK]:
            block += table.take(f, axis=0, out=taken[: len(block)], mode="clip")
        softmax(block)
    return z


def group_sums(rows: np.ndarray, at: np.ndarray, sizes: np.ndarray, long: int = 32) -> np.ndarray:
    """Sums of the rows ``at``, the next ``sizes[i]`` for group i.

    Groups of ``long`` rows or more are summed one by one, the others together: first rows, then second rows, and so on.
    """
    sums, starts = np.empty((len(sizes), rows.shape[1]), rows.dtype), np.cumsum(sizes) - sizes
    for i in np.flatnonzero(sizes >= long).tolist():
        sums[i] = np.ones(sizes[i], rows.dtype) @ rows.take(at[starts[i] : starts[i] + sizes[i]], axis=0, mode="clip")
    short = np.flatnonzero(sizes < long)
    short = short[np.argsort(-sizes[short].astype(np.int16), kind="stable")]  # those with a row left come first
    left = len(short) - np.cumsum(np.bincount(sizes[short], minlength=1))
    for start in range(0, len(short), BLOCK):
        own = short[start : start + BLOCK]
        total = rows.take(at[starts[own]], axis=0, mode="clip")
        taken = np.empty_like(total)
        for k in range(1, sizes[own[0]]):
            n = min(left[k] - start, len(own))
            total[:n] += rows.take(at[starts[own[:n]] + k], axis=0, out=taken[:n], mode="clip")
        sums[own] = total
    return sums


def descend(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, slope: np.ndarray, rate: float) -> None:
    """A gradient step of different ``rows``, each with a step size that falls with the sum of its squared slopes."""
    width = slope.shape[1]
    sums = squares[rows] + (slope * slope) @ np.full(width, 1 / width, slope.dtype)
    squares[rows] = sums
    slope *= (rate / np.sqrt(1 + sums))[:, None]
    np.subtract(table.take(rows, axis=0, mode="clip"), slope, out=slope)
    whole = np.dtype((np.void, slope.itemsize * width))  # rows are copied whole, not number by number
    np.put(table.view(whole), rows, slope.view(whole), mode="clip")


@dataclass
class Model:
    """Counts of common tokens, by falling frequency, and the weights of both softmaxes.

    The first ``frequent`` tokens belong to class ``rank // classes``.
    """

    keys: np.ndarray
    times: np.ndarray
    bias: np.ndarray  # log frequency of the classes, the last for rare tokens
    member_bias: np.ndarray  # log frequency of the members of each class
    height: int  # rows of weights of either softmax
    files: list[str] = field(default_factory=list)  # these hold the weights; none do before the first round

    def load(self) -> None:
        """Take the weights from this machine's copy of the files."""
        values = np.zeros(self.size, np.float32)
        for name in self.files:
            table = pq.read_table(SparkFiles.get(name))
            for at, weights in zip(table["slice"].to_pylist(), table["weights"], strict=True):
                part = np.frombuffer(weights.as_buffer(), np.float32)
                values[at * SLICE : at * SLICE + len(part)] = part
        by_class, by_member = np.split(values, [self.height * (self.classes + 1)])
        self.weights = by_class.reshape(self.height, -1)  # by feature and class
        self.member_weights = by_member.reshape(self.height, -1)  # by feature with class, and member
        self.squares = [np.zeros(self.height, np.float32) for _ in range(2)]
        self.ranks = np.r_[np.argsort(self.keys), COMMON]
        self.sorted_keys = np.r_[np.sort(self.keys), np.iinfo(np.int64).max]

    @property
    def size(self) -> int:
        return self.height * (2 * self.classes + 1)

    @property
    def classes(self) -> int:
        return self.member_bias.shape[1]

    @property
    def frequent(self) -> int:
        return self.classes**2

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Numbers of all tokens with start marks before each text; where the tokens are; what :func:`tokens_of` returns."""
        distinct, which, sizes = tokens_of(texts)
        at = np.arange(len(which)) + np.repeat(np.arange(1, len(texts) + 1) * DISTANCES[-1], sizes)
        ids = np.full(len(which) + (len(texts) + 1) * DISTANCES[-1], -1, np.int64)
        keys = keys_of(distinct)
        found = np.searchsorted(self.sorted_keys, keys)
        ranks = np.where(self.sorted_keys[found] == keys, self.ranks[found], COMMON)
        ids[at] = ((keys & (1 << 45) - 1) << 18 | ranks)[which]
        return ids, at, distinct, which, sizes

    def features(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """32-bit hashes of the tokens before each position ``at``: a row for each feature."""
        before = [ids[at - d] >> 18 for d in DISTANCES]
        mixed = [b * (MIX + 2 * d * HALF) for b, d in zip(before, DISTANCES, strict=True)]
        return np.stack([m >> 32 & HALF for m in [*mixed, (mixed[0] >> 20) * MIX + mixed[1]]])

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        return hashes * self.height >> 32

    def members(self, features: np.ndarray, own: np.ndarray) -> np.ndarray:
        return self.rows(features * 1_640_531_527 + own * 1_000_000_007 & HALF)

    def chances(self, features: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
        """Class probabilities of every position, and member probabilities of those with a frequent token."""
        rows = self.rows(features)
        classes = chances_of(self.bias, self.weights, rows)
        frequent = np.flatnonzero(target < self.frequent)
        own = target[frequent] // self.classes
        hashed = self.members(features[:, frequent], own)
        members = chances_of(self.member_bias, self.member_weights, hashed, own)
        return rows, classes, frequent, own, hashed, members

    def log_chances(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log10 probability of each token; for rare ones, of their class only."""
        target = ids[at] & RANK
        _, classes, frequent, own, _, members = self.chances(self.features(ids, at), target)
        chance = classes[:, self.classes].astype(np.float64)
        within = members[np.arange(len(own)), target[frequent] % self.classes]
        chance[frequent] = classes[frequent, own].astype(np.float64) * within
        return np.log10(np.maximum(chance, 1e-30))

    def learn(self, ids: np.ndarray, at: np.ndarray, rate: float) -> None:
        """One gradient step on a minibatch, each row of weights with its own step size."""
        target, n = ids[at] & RANK, len(at)
        rows, classes, frequent, own, hashed, members = self.chances(self.features(ids, at), target)
        classes[np.arange(n), np.minimum(target // self.classes, self.classes)] -= 1
        members[np.arange(len(own)), target[frequent] % self.classes] -= 1
        for table, sums, where, error in (
            (self.weights, self.squares[0], rows, classes), (self.member_weights, self.squares[1], hashed, members),
        ):
            for f in where:
                both = np.sort(f << 32 | np.arange(len(f)))  # rows of one feature together
                order, f = both & 0xFFFFFFFF, both >> 32
                starts = np.flatnonzero(np.r_[True, f[1:] != f[:-1]][: len(f)])
                times = np.diff(starts, append=len(f))
                several = times > 1
                if several.any():
                    slope = group_sums(error, order[np.repeat(several, times)], times[several])
                    descend(table, sums, f[starts[several]], slope, rate)
                once = starts[~several]  # most features of a minibatch, which need no sum
                for start in range(0, len(once), BLOCK):
                    part = once[start : start + BLOCK]
                    descend(table, sums, f[part], error.take(order[part], axis=0, mode="clip"), rate)


def start_model(counts: DataFrame, total: int, distinct: int) -> Model:
    """A model of frequencies alone. Classes hold neighbours in frequency."""
    classes, rows = sizes_for(distinct)
    top = counts.orderBy(F.desc("times"), "token").limit(COMMON).toArrow()
    times = top["times"].to_numpy().astype(float)
    by_class = np.zeros(classes**2)
    by_class[: len(times)] = times[: classes**2]
    shares = np.r_[by_class.reshape(classes, classes).sum(axis=1), max(total - by_class.sum(), 0) + 1]
    smoothed = np.maximum(by_class, 1e-9).reshape(classes, classes)
    return Model(
        top["token"].to_numpy(),
        times,
        np.log(np.maximum(shares, 1e-9) / shares.sum()).astype(np.float32),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
        rows,
    )


def train_round(docs: DataFrame, tokens: int, model: Model, rate: float, batch_tokens: int = 1 << 15) -> None:
    """Let every task learn from its part of ``docs`` and give ``model`` the average weights, by tokens learnt from.

    ``tokens`` is about how many ``docs`` has.
    Few texts are learnt from in smaller minibatches, since a round of one or two steps would change little.
    Learnt weights travel in half precision, which is far finer than a gradient step. Small parts are learnt from in one
    task, with a token for every four weights or more, so that what travels stays in proportion to the texts.
    """
    size = model.size
    batch_tokens = min(batch_tokens, max(256, tokens // 16))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        model.load()
        for whole in batches:
            for start in range(0, len(whole), 500):
                ids, at, *_ = model.numbers(whole.column("text").slice(start, 500))
                for part in np.array_split(at, -(-len(at) // batch_tokens)):
                    model.learn(ids, part, rate)
                seen += len(at)
        if seen:
            weights = np.r_[model.weights.ravel(), model.member_weights.ravel()].astype(np.float16)
            parts = [weights[i : i + SLICE] for i in range(0, size, SLICE)]
            columns = [pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes() for x in parts])], ["slice", "seen", "weights"])

    def average(group: pa.Table) -> pa.Table:
        total, seen = 0.0, sum(group["seen"].to_pylist())
        for n, weights in zip(group["seen"], group["weights"], strict=True):
            total = total + np.frombuffer(weights.as_py(), np.float16).astype(np.float32) * (n.as_py() / seen)
        return pa.table({"slice": group["slice"][:1], "weights": [total.astype(np.float32).tobytes()]})

    learnt = docs.select("text").coalesce(max(1, 4 * tokens // size)).mapInArrow(learn, "slice int, seen long, weights binary")
    averages = learnt.groupBy("slice").applyInArrow(average, "slice int, weights binary")
    averages = saved(averages.repartition(-(-size // FILE)), "language-model")
    if not averages.isEmpty():
        model.files = sent_to_executors(averages)


def score_documents(
    docs: DataFrame, parts: int = 7, held_out: int = 2, rounds: int = 3, rate: float = 0.15
) -> DataFrame:
    """The log10 probability of each whole text of ``docs`` (doc_id, text), under the model and under frequencies alone.

    The model learns from all rows but those whose crc32(doc_id) modulo ``parts`` is ``held_out``, in ``rounds`` over
    different parts of them. Returned are doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (frequencies smoothed by one) and score. NULL and empty texts have the end token only. Every row gives
    one row, repeated ids included.
    """
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"), (key % parts == held_out).alias("held_out")
    )
    training = docs.where("not held_out")
    counts = count_tokens(training)
    totals = counts.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = totals["n"], totals["v"]
    model = start_model(counts, total, distinct)
    for r in range(rounds):
        train_round(training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == r), total // rounds, model, rate)
    frequent = min(model.frequent, len(model.times))
    rest = np.log10(total - model.times[:frequent].sum() + distinct - frequent + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        seen = np.r_[np.log10(model.times + 1), np.zeros(COMMON + 1 - len(model.times))]
        model.load()
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                ids, at, distinct, which, sizes = model.numbers(batch.column("text"))
                chance = np.concatenate([model.log_chances(ids, at[i : i + 8192]) for i in range(0, len(at), 8192)])
                own = ids[at] & RANK
                base = seen[own]
                chance += np.where(own >= model.frequent, base - rest, 0)
                starts = np.r_[0, np.cumsum(sizes)[:-1]]
                missing = np.flatnonzero(own == COMMON)
                tokens = [distinct[i] for i in which[missing].tolist()]
                rare = rare_tokens(tokens, np.searchsorted(missing, np.r_[starts, len(own)]))
                columns = [
                    pa.array(range(row, row + len(batch)), pa.int64()), batch.column("doc_id"), batch.column("held_out"),
                    pa.array(sizes, pa.int64()), pa.array(np.add.reduceat((own < COMMON).astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(chance, starts)),
                    rare,
                ]
                row += len(batch)
                yield pa.RecordBatch.from_arrays(
                    columns, ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "chance", "rare"]
                )

    scored = saved(docs.mapInArrow(score, SCORED), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
    found = rare.join(counts.withColumnRenamed("times", "trained"), "token")
    found = found.groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("trained") + 1)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("chance") + more).alias("score"),
    )
