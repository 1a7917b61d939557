"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is scaled to length one, rotated by a fixed random rotation and stored as one sign bit per dimension, with
two correction scalars: its length and how well the signs follow its direction. The bits estimate any inner product
without bias, within an error that shrinks with the dimension. A search estimates all products from the bits and
computes the true product only where the upper end of the error range may still reach the nearest found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import saved

INDEX = "vec_id long, vector array<float>, code binary, norm double, alignment double"
FOUND = "query_id long, vec_id long, score double"
#: Standard errors that the estimate may be off before a neighbour is missed.
ERRORS = 3.0


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random rotation: the orthogonal factor of a Gaussian matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared.

    Left out are NULL vectors, zero vectors, those that hold NULL or non-finite components, and those whose length is
    not the most frequent one.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    return rows.where(F.size("vector") == (sizes[0]["d"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float32).reshape(len(column), -1)


def build_index(vectors: DataFrame) -> DataFrame:
    """A table with the code and correction scalars of every usable vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotate = None
        for batch in batches:
            if not len(batch):
                continue
            rows = matrix(batch.column(1)).astype(np.float64)
            rotate = rotation(rows.shape[1]) if rotate is None else rotate
            norm = np.linalg.norm(rows, axis=1)
            turned = rows / norm[:, None] @ rotate.T
            codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
            alignment = np.abs(turned).sum(axis=1) / np.sqrt(rows.shape[1])
            columns = [*batch.columns, pa.array(codes, pa.binary()), pa.array(norm), pa.array(alignment)]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in INDEX.split(", ")])

    return saved(usable(vectors).mapInArrow(encode, INDEX), "vector-index")


class Nearest:
    """The nearest vectors to each of a block of queries among all rows seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries.astype(np.float64), k
        self.norms = np.linalg.norm(self.queries, axis=1)
        self.turned = (self.queries @ rotation(queries.shape[1]).T).astype(np.float32)
        self.found = np.zeros((0, 3))
        self.rows = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))  # query, vec_id, score
        self.reach = np.full(len(ids), -np.inf)  # the k-th best score of each query

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, norm: np.ndarray, alignment: np.ndarray):
        d = vectors.shape[1]
        signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
        estimate = (signs @ self.turned.T) * (norm / alignment / np.sqrt(d))[:, None].astype(np.float32)
        loose = ERRORS * norm * np.sqrt(np.maximum(0, 1 - alignment**2)) / alignment / np.sqrt(max(1, d - 1))
        if np.isinf(self.reach).any():  # true scores of the likeliest rows show how far a neighbour has to reach
            likely = np.argpartition(-estimate, min(2 * self.k, len(ids) - 1), axis=0)[: 2 * self.k]
            self.keep(ids, vectors, likely.ravel(), np.tile(np.arange(len(self.ids)), len(likely)))
        upper = estimate + loose[:, None].astype(np.float32) * self.norms.astype(np.float32)
        row, query = np.nonzero(upper >= self.reach.astype(np.float32) - 1e-5 * self.norms.astype(np.float32))
        for at in range(0, len(row), 1 << 18):
            self.keep(ids, vectors, row[at : at + (1 << 18)], query[at : at + (1 << 18)])

    def keep(self, ids: np.ndarray, vectors: np.ndarray, row: np.ndarray, query: np.ndarray) -> None:
        """Take in pairs of rows and queries by their true score."""
        score = (vectors[row].astype(np.float64) * self.queries[query]).sum(axis=1)
        good = (score >= self.reach[query]) & (ids[row] != self.ids[query])
        new = query[good], ids[row][good], score[good]
        query, vec_id, score = (np.concatenate(x) for x in zip(self.rows, new, strict=True))
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        fresh = np.r_[True, (query[1:] != query[:-1]) | (vec_id[1:] != vec_id[:-1])] if len(query) else order > 0
        query, vec_id, score = query[fresh], vec_id[fresh], score[fresh]
        starts = np.searchsorted(query, np.arange(len(self.ids) + 1))
        near = np.arange(len(query)) - starts[query] < self.k
        full = np.flatnonzero(np.diff(starts) >= self.k)
        self.reach[full] = score[starts[full] + self.k - 1]
        self.rows = query[near], vec_id[near], score[near]


def search(index: DataFrame, queries: DataFrame, k: int, block: int = 4096) -> DataFrame:
    """The ``k`` nearest index rows of each query (vec_id, vector): query_id, rank (from 1), vec_id, score.

    Nearest means the largest inner product in double precision, ties to the smaller vec_id. A query's own row is
    left out; with fewer candidates all are returned. Repeated ids count once. Queries go to the executors in blocks
    of about ``block``, so that a task holds one block whatever their number. No query or no index row gives no rows.
    """
    spark = index.sparkSession
    blocks = max(1, -(-queries.count() // block))
    parts = []
    for b in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).select("vec_id", "vector").toArrow()
        rows = rows.combine_chunks()
        if not len(rows):
            continue
        ids, at = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        vectors = np.array(rows["vector"].to_pylist(), np.float32)[at]

        def scan(
            batches: Iterator[pa.RecordBatch], ids: np.ndarray = ids, vectors: np.ndarray = vectors
        ) -> Iterator[pa.RecordBatch]:
            nearest = Nearest(ids, vectors, k)
            for batch in batches:
                for at in range(0, len(batch), 4096):
                    part = batch.slice(at, 4096)
                    codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(part), -1)
                    nearest.add(
                        part.column("vec_id").to_numpy(), matrix(part.column("vector")), codes,
                        part.column("norm").to_numpy(), part.column("alignment").to_numpy(),
                    )
            query, vec_id, score = nearest.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"]
            )

        parts.append(index.mapInArrow(scan, FOUND))
    found = spark.createDataFrame([], FOUND) if not parts else parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
