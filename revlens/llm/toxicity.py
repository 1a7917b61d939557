"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are words and, for words with endings never seen, their first letters. They weigh their log-odds between toxic and clean training texts, smoothed by a Dirichlet prior in proportion to
the number of texts that hold them; what doesn't differ significantly weighs nothing. Every token also costs a little, so a segment's sum
peaks where toxic tokens stand close together. One pass finds all maximal segments. How high a segment scores by chance
in clean text of the same length follows an extreme-value distribution; segments beyond it are the toxic passages, and
their summed evidence becomes a probability by the share of toxic training texts with as much.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.contamination import words_of
from revlens.llm.storage import saved

PASSAGE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])
PASSAGES = "array<struct<start: long, length: long, score: double>>"


#: Bytes of the word beginnings that stand in for words without a weight of their own, longest first.
STEMS = (5, 4)


def tokens_of(words: set[bytes]) -> set[bytes]:
    return words | {w[:n] + b"*" for w in words for n in STEMS if len(w) > n}


def segments(weights: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of ``weights - cost``: (start, length, score), in order.

    Only tokens with a weight start or end a segment, so the scan steps from one to the next.
    """
    # Start, end, sum before, sum after, and which earlier one is the last to start lower. Following these links skips
    # all that can't be joined, so the scan takes time in proportion to the tokens.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at in np.flatnonzero(weights).tolist():
        total -= cost * (at - last - 1)
        last, before = at, total
        total += float(weights[at]) - cost
        if total <= before:
            continue
        start, low, j = at, before, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, _, low, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append((start, at + 1, low, total, j))
    return [(start, end - start, high - low) for start, end, low, high, _ in found]


@dataclass
class Model:
    """Token weights, the extreme-value parameters of clean text, and how evidence turns into a probability."""

    weights: dict[bytes, float]
    cost: float
    decay: float
    scale: float
    slope: float
    offset: float

    def weights_of(self, words: list[bytes]) -> np.ndarray:
        known, (first, second) = self.weights.get, STEMS
        return np.array([known(w) or known(w[:first] + b"*") or known(w[:second] + b"*") or 0.0 for w in words])

    def passages(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The evidence of a text, and its passages that clean text has by chance less than once in five texts."""
        words = words_of(text)
        weights = self.weights_of(words)
        if not (weights > self.cost).any():
            return 0.0, []
        chance = np.log(self.scale * len(words))
        found = [(s, n, x) for s, n, x in segments(weights, self.cost) if self.decay * x - chance > np.log(5)]
        return float(sum(self.decay * x - chance for _, _, x in found)), found

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(evidence), -50, 50)))


def token_weights(counts: np.ndarray, prior: float, significance: float, effect: float) -> np.ndarray:
    """Log-odds of tokens from rows of (clean, toxic) counts; 0 if below ``effect`` or ``significance`` deviations."""
    totals = counts.sum(axis=0)
    seen = np.maximum(counts + prior * counts.sum(axis=1, keepdims=True), 1e-9)
    odds = np.log(seen / (totals + prior * totals.sum() - seen))
    weight = odds[:, 1] - odds[:, 0]
    clear = np.abs(weight) >= np.maximum(effect, significance * np.sqrt((1 / seen).sum(axis=1)))
    return np.where(clear, weight, 0)


def chance_decay(weights: np.ndarray, clean: np.ndarray, cost: float) -> float:
    """The exponential rate at which segment scores thin out in clean text: the positive root of E[exp(r x)] = 1."""
    share = clean / clean.sum()
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * (weights - cost)) < 1 else (low, middle)
    return low


def chance_scale(clean: DataFrame, model: Model) -> float:
    """How often, per word, clean text starts a segment: the maximum-likelihood scale of the extreme-value distribution.

    A text of n words whose best segment scores x stays below it with probability exp(-scale * n * exp(-decay * x)).
    Texts without any segment say nothing about how high segments score.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for text in batch.column(0):
                weights = model.weights_of(words_of(text.as_py()))
                if found := segments(weights, model.cost):
                    terms.append(len(weights) * np.exp(-model.decay * max(x for _, _, x in found)))
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.float64())], ["term"])

    sums = clean.select("text").mapInArrow(best, "term double").agg(F.count("*"), F.sum("term")).first()
    return float((sums[0] + 1) / ((sums[1] or 0) + 20))


def scan(docs: DataFrame, model: Model, *others: str) -> DataFrame:
    """The columns ``others`` of ``docs`` with ``evidence`` and the toxic ``passages`` of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(t.as_py()) for t in batch.column("text")]
            passages = [[dict(zip(("start", "length", "score"), p, strict=True)) for p in ps] for _, ps in found]
            added = [pa.array([e for e, _ in found], pa.float64()), pa.array(passages, pa.list_(PASSAGE))]
            kept = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, *added], [*others, "evidence", "passages"])

    rows = docs.select(*others, F.col("text").cast("string").alias("text"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in others), "evidence double", f"passages {PASSAGES}"]))


def fit(
    labelled: DataFrame,
    prior: float = 0.05,
    significance: float = 4.0,
    effect: float = 1.5,
    cost: float = 0.2,
) -> Model:
    """Fit on ``labelled`` (text, label 0 or 1), a bounded sample. The prior counts as ``prior`` times the texts themselves.

    The model holds all tokens that differ significantly, so its size follows from that of the sample.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[label].update(tokens_of(set(words_of(text.as_py()))))
            tokens = list(counts[0] | counts[1])
            columns = [pa.array(tokens, pa.binary()), *(pa.array([c[t] for t in tokens], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["token", "clean", "toxic"])

    rows = labelled.select("text", F.col("label").cast("int")).where(F.col("label").isin(0, 1))
    tokens = rows.mapInArrow(count, "token binary, clean long, toxic long").groupBy("token")
    tokens = saved(tokens.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "token-counts")
    totals = tokens.agg(F.sum("clean"), F.sum("toxic")).first()
    totals = np.array([totals[0] or 0, totals[1] or 0], float)
    # A token needs some occurrences to differ significantly.
    seen = tokens.where("toxic + clean >= 5").toArrow()
    counts = np.stack([seen["clean"].to_numpy(), seen["toxic"].to_numpy()], 1).astype(float).reshape(-1, 2)
    counts = np.vstack([counts, np.maximum(0, totals - counts.sum(axis=0))])  # the rest counts as one token
    weights = token_weights(counts, prior, significance, effect) if totals.min() > 0 else np.zeros(len(counts))
    weights[-1] = 0
    decay = chance_decay(weights, counts[:, 0] + 1e-9, cost)
    chosen = {t: float(w) for t, w in zip(seen["token"].to_pylist(), weights, strict=False) if w}
    model = Model(chosen, cost, decay, 1.0, 1.0, -1.0)
    model.scale = chance_scale(rows.where("label = 0"), model)
    bins = scan(rows, model, "label").groupBy("label", F.round(F.log1p("evidence") * 4).alias("bin")).count().collect()
    x, y, n = (np.array([r[c] for r in bins], float) for c in ("bin", "label", "count"))
    model.slope, model.offset = logistic(x / 4, y, n)
    return model


def logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression, with a weak pull to 0."""
    rows, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (n * (y - p)) - 0.1 * beta
        step = np.linalg.solve((rows * (n * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), slope)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def classify(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", parts: int = 5, held_out: int = 0, sample: int = 20_000
) -> DataFrame:
    """doc_id, ``held_out``, ``score`` (the probability of label 1), ``predicted`` and toxic ``passages`` of each row.

    Learns from at most about ``sample`` labelled rows, drawn by a hash of the id, never from those whose
    crc32(doc_id) modulo ``parts`` is ``held_out``. Only the text enters a score. NULL and empty texts have no evidence.
    Without labels of both classes no token has a weight, and all scores are equal. Passages count words from 0.
    """
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = docs.select("doc_id", "text", (key % parts == held_out).alias("held_out"))
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isin(0, 1) & (key % parts != held_out))
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    model = fit(saved(docs.join(drawn, "doc_id").select("text", "label"), "labelled-texts"))
    found = scan(docs, model, "doc_id", "held_out")
    chance = F.lit(model.offset) + F.lit(model.slope) * F.log1p("evidence")
    score = 1 / (1 + F.exp(-chance))
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
