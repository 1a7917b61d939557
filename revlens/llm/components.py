"""Connected components of a graph that no single machine holds.

Rounds of two steps bring every node under the smallest id of its component: each node links its larger neighbours,
then its smaller ones, to the smallest id it knows. Both are a grouped minimum and a join. The links lie in a written
table between rounds, and the number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved


def contracted(edges: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same ids as ``edges``, at most one for each id in a batch, b the smallest."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent: dict[int, int] = {}

            def root(x: int, parent: dict[int, int] = parent) -> int:
                while (up := parent.setdefault(x, x)) != x:
                    parent[x] = parent[up]
                    x = up
                return x

            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            stars = [(x, root(x)) for x in parent]
            stars = [x for x in stars if x[0] != x[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in stars], pa.int64()) for i in (0, 1)], ["a", "b"]
            )

    return edges.select("a", "b").mapInArrow(join, "a long, b long")


def smallest(edges: DataFrame, at: str) -> DataFrame:
    """``edges`` with ``least``, the smallest id among the node in column ``at`` and its neighbours."""
    other = "b" if at == "a" else "a"
    return edges.join(edges.groupBy(at).agg(F.least(F.min(other), F.first(at)).alias("least")), at)


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in ``edges`` (a, b) but the smallest of each component, which is its name."""
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = smallest(both, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        known = smallest(larger, "a")
        links = known.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            known.select("a", F.col("least").alias("b"))
        )
        edges = saved(links.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
