"""A quality classifier: regularised quadratic discriminant analysis over statistics of the text.

Each class is a normal distribution of transformed text statistics. Class means and covariances come from sums that
Spark adds up over all labelled rows. Every class covariance is shrunk towards the pooled one and towards a multiple
of the identity, the more so the fewer rows the class has. A score compares the two log densities, each a Mahalanobis
distance through the Cholesky factor of its covariance, which is inverted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from revlens.llm.storage import saved

GROUPS = {
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "line": b"\n",
    "stop": b".,;:?'\"()-",
    "mark": b"!",
    "symbol": b"#$%&*+=@^~_\\",
    "bar": b"|<>{}[]/",
}
NAMES = [*GROUPS, "words", "word_length", "distinct", "lines_again", "pairs_again"]


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text: log shares of character groups, sizes, and how much of it repeats."""
    content = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    shares = [np.log((counts[list(g)].sum() + 0.5) / (len(content) + 50)) for g in GROUPS.values()]
    words, lines = content.lower().split(), [x for x in content.split(b"\n") if x]
    n = len(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *map(float, shares),
        float(np.log1p(n)),
        float(np.log((sum(map(len, words)) + 5) / (n + 1))),
        float(np.log(len(set(words)) + 1) / np.log(n + 2)),
        float(np.log((len(lines) - len(set(lines)) + 0.5) / (len(lines) + 1))),
        float(np.log((max(0, n - 1 - pairs) + 0.5) / (n + 1))),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``statistics``, written once."""
    docs = docs.drop("statistics").withColumn("text", F.col("text").cast("string"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, values], [*rest.schema.names, "statistics"])

    fields = [f for f in docs.schema.fields if f.name != "text"]
    return saved(docs.mapInArrow(scan, StructType([*fields, StructField("statistics", ArrayType(DoubleType()))])), "statistics")


@dataclass
class Discriminant:
    """Means, inverted Cholesky factors and constants of both classes; a missing class leaves a constant score."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        if not len(self.means):
            return np.full(len(rows), self.prior)
        density = [
            c - 0.5 * np.square((rows - m) @ f.T).sum(axis=1)
            for m, f, c in zip(self.means, self.factors, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit(labelled: DataFrame, label: str, toward_pooled: float = 30.0, toward_identity: float = 0.01) -> Discriminant:
    """Fit on all rows of ``labelled`` (statistics, and ``label`` 0 or 1; other labels are ignored).

    A class of n rows takes the share ``toward_pooled`` / (n + ``toward_pooled``) from the pooled covariance.
    """
    d = len(NAMES)
    x = [F.col("statistics")[i] for i in range(d)]
    upper = [(i, j) for i in range(d) for j in range(i, d)]
    sums = labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in upper]).alias("second"),
    )
    classes = {int(r[label]): r for r in sums.collect()}  # two rows
    n = np.array([classes[k]["n"] if k in classes else 0 for k in (0, 1)], float)
    prior = float((n[1] + 1) / (n.sum() + 2))
    if n.min() < 2:
        return Discriminant(np.zeros((0, d)), np.zeros((0, d, d)), np.zeros(0), prior)
    means = np.array([np.array(classes[k]["first"]) / n[k] for k in (0, 1)])
    scatter = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), total in zip(upper, classes[k]["second"], strict=True):
            scatter[k, i, j] = scatter[k, j, i] = total - n[k] * means[k, i] * means[k, j]
    pooled = scatter.sum(axis=0) / n.sum()
    factors, constants = [], []
    for k in (0, 1):
        share = toward_pooled / (n[k] + toward_pooled)
        covariance = (1 - share) * scatter[k] / n[k] + share * pooled
        even = max(np.trace(covariance) / d, 1e-6)
        cholesky = np.linalg.cholesky((1 - toward_identity) * covariance + toward_identity * even * np.eye(d))
        factors.append(np.linalg.inv(cholesky))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(cholesky)).sum())
    return Discriminant(means, np.array(factors), np.array(constants), prior)


def score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``rows`` (statistics and any others) with ``score``, the probability of label 1, and ``predicted``."""
    rows = rows.drop("score", "predicted")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("statistics").flatten(), float).reshape(len(batch), -1)
            scores = model.score(values) if len(batch) else np.zeros(0)
            columns = [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "score", "predicted"])

    added = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return rows.mapInArrow(scan, StructType([*rows.schema.fields, *added])).drop("statistics")


def marked(docs: DataFrame, parts: int, held_out: int) -> DataFrame:
    """``docs`` with ``held_out``: whether crc32(doc_id) modulo ``parts`` is that number."""
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return docs.drop("held_out").withColumn("held_out", key % parts == held_out)


def learn(rows: DataFrame, labels: DataFrame, label: str) -> Discriminant:
    """Fit on the ``statistics`` of rows that are not held out and have a ``label`` in ``labels``."""
    known = labels.select("doc_id", F.col(label).alias("label"))
    return fit(rows.where("not held_out").select("doc_id", "statistics").join(known, "doc_id"), "label")


def classify(docs: DataFrame, labels: DataFrame, label: str = "quality", parts: int = 3, held_out: int = 1) -> DataFrame:
    """Score every row of ``docs`` after learning from ``labels`` (doc_id and ``label``).

    Rows whose crc32(doc_id) modulo ``parts`` is ``held_out`` are never learnt from; the column ``held_out`` marks them.
    Only the text enters a score. NULL and empty texts have the statistics of a text of no words. Without labels of
    both classes every score is the share of label 1. ``text`` is left out; clashing columns are replaced.
    """
    rows = text_statistics(marked(docs, parts, held_out))
    return score(rows, learn(rows, labels, label))


def keep_good(docs: DataFrame, labels: DataFrame, label: str = "quality", parts: int = 3, held_out: int = 1) -> DataFrame:
    """The rows of ``docs`` that :func:`classify` predicts label 1 for, with all their columns."""
    model = learn(text_statistics(marked(docs.select("doc_id", "text"), parts, held_out)), labels, label)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column("text")]).reshape(len(batch), len(NAMES))
            yield batch.filter(pa.array(model.score(rows) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
