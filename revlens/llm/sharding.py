"""Consistent-hash sharding with bounded loads.

Every shard owns many virtual nodes on a hash ring. A key belongs to the next virtual node clockwise; a shard that is
full passes further keys on clockwise. How many keys of which arc go where follows from the key counts per arc alone,
so the driver plans with one number per virtual node, whatever the size of the data, and the rows look their place up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.numbering import numbered

VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the virtual nodes (ascending, 0 to 2**32) and the shard that owns each.

    A node's position depends on its shard and number only, so a further shard leaves all others in place.
    """
    node = np.arange(shards * virtual_nodes, dtype=np.uint64)
    shard, number = node // np.uint64(virtual_nodes), node % np.uint64(virtual_nodes)
    mixed = (shard << np.uint64(32) | number) + np.uint64(0x9E3779B97F4A7C15)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(multiplier)
    position = (mixed ^ (mixed >> np.uint64(31))) >> np.uint64(32)
    order = np.lexsort((node, position))
    return position[order].astype(np.int64), shard[order].astype(np.int64)


def plan(counts: np.ndarray, owners: np.ndarray, shards: int, slack: float = 0.0) -> list[tuple[int, ...]]:
    """Where the keys of each arc go: rows of (arc, first, last, shard, slot of the first).

    Shards keep the keys of their own arcs as far as they have room; the rest continues clockwise to the next shard
    with room. With ``slack`` 0 the loads differ by one at most; else a shard takes up to (1 + slack) x the mean.
    """
    total = int(counts.sum())
    wanted = np.bincount(owners, weights=counts, minlength=shards)
    if slack > 0:
        room = np.full(shards, math.ceil((1 + slack) * total / shards))
    else:
        room = np.full(shards, total // shards)
        room[np.argsort(-wanted, kind="stable")[: total % shards]] += 1
    used, placed, left = np.zeros(shards, np.int64), [], []

    def put(arc: int, first: int, shard: int, n: int) -> int:
        n = int(min(n, room[shard] - used[shard]))
        if n:
            placed.append((arc, first, first + n - 1, shard, int(used[shard])))
            used[shard] += n
        return n

    for arc, n in enumerate(counts):
        kept = put(arc, 0, int(owners[arc]), int(n))
        if kept < n:
            left.append((arc, kept, int(n)))
    for arc, first, n in left:
        node = arc
        while first < n:
            node = (node + 1) % len(owners)
            first += put(arc, first, int(owners[node]), n - first)
    return placed


def shard_rows(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES, slack: float = 0.0
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within each shard).

    Keys may be NULL or repeat: equal keys share an arc and part only where a shard is full. An empty table gives an
    empty result. Columns called ``shard``, ``slot``, ``position``, ``class``, ``nth`` or ``task`` are replaced.
    """
    positions, owners = ring(shards, virtual_nodes)

    def arc(batch: pa.RecordBatch) -> np.ndarray:
        return np.searchsorted(positions, batch.column("position").to_numpy()) % len(positions)

    rows = rows.drop("shard", "slot").withColumn("position", F.shiftrightunsigned(F.xxhash64(key), 32))
    keys, by_arc = numbered(rows, arc, len(positions), "sharding")
    counts = np.zeros(len(positions), np.int64)
    for row in by_arc.collect():  # one number for each virtual node
        counts[row["class"]] = row["n"]
    places = rows.sparkSession.createDataFrame(
        plan(counts, owners, shards, slack), "`class` int, first long, last long, shard int, slot long"
    )
    inside = F.col("nth").between(F.col("place.first"), F.col("place.last"))
    same = keys["class"] == F.col("place.class")
    placed = keys.join(F.broadcast(places.alias("place")), same & inside)
    slot = F.col("place.slot") + F.col("nth") - F.col("place.first")
    kept = [keys[c] for c in keys.columns if c not in ("position", "class", "nth")]
    return placed.select(*kept, F.col("place.shard").alias("shard"), slot.alias("slot"))
