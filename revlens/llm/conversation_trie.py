"""The trie of all conversation beginnings, with how much text its shared nodes save.

Equal conversations are grouped first: each distinct sequence of turns carries a weight and the ids that end there.
A sequence is a leaf if an anti-join finds it among no other's proper beginnings. The nodes are the weighted beginnings
of the distinct sequences, told apart by two 64-bit hashes over places and turns.

Every node belongs to the sequence with the smallest id through it, so each sequence owns a stretch from some depth to
its end. Subtree totals over distinct nodes are therefore sums over sequences, and no step walks the tree.

A conversation's rows are dealt into blocks of places; a running total adds those of the blocks before, so a
conversation of any length spreads over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.operators.skew import hot_key_join

BLOCK = 4096  # turn numbers or places that one task takes of a conversation
IDS = 100_000  # ids, at most, that are joined into one piece of an end list
NODE = ["depth", "a", "b"]


def running(rows: DataFrame, order: list[Column], totals: dict[str, Column], exclusive: dict[str, Column]) -> DataFrame:
    """``rows`` (conv_id, block, ...) with running ``totals`` (summed) and ``exclusive`` (bitwise) per conversation.

    Rows run in ``order`` within ascending blocks; a total includes its own row.
    """
    inner = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = [(name, F.sum, value) for name, value in totals.items()]
    sums += [(name, F.bit_xor, value) for name, value in exclusive.items()]
    blocks = rows.groupBy("conv_id", "block").agg(*[total(value).alias(name) for name, total, value in sums])
    blocks = blocks.select(
        "conv_id", "block", *[F.coalesce(total(name).over(before), F.lit(0)).alias(f"{name}_before") for name, total, _ in sums]
    )
    joined = rows.select("*", *[total(value).over(inner).alias(name) for name, total, value in sums]).join(
        blocks, ["conv_id", "block"]
    )
    whole = {name: F.col(name) + F.col(f"{name}_before") for name in totals}
    whole |= {name: F.col(name).bitwiseXOR(F.col(f"{name}_before")) for name in exclusive}
    return joined.withColumns(whole).drop("block", *[f"{name}_before" for name, _, _ in sums])


def placed_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of every row, ``place`` counting the turns of a conversation from 1.

    Turns run by number, NULL first; those of one number by role and text. NULL roles and texts are empty.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK).cast("long"), F.lit(-(1 << 62)))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        block.alias("block"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return running(rows, order, {"place": F.lit(1)}, {}).select("conv_id", "place", "role", "text")


def end_lists(conversations: DataFrame) -> DataFrame:
    """The SHA-256 of the ascending, comma-joined ids of each node in which conversations (conv_id, node) end.

    Pieces of the lists are joined in parallel; only the digest itself runs through a list in order.
    """
    piece = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = conversations.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("piece")).agg(piece.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            ended = []
            for *own, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if node:
                        ended.append([*node, state.hexdigest()])
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield rows_of(ended)
        if node:
            yield rows_of([[*node, state.hexdigest()]])

    def rows_of(ended: list[list]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array([row[i] for row in ended], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, [*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, place from 1 without gaps, role, text).

    Ids of ``conversations`` that have no turns end in the root, the beginning of depth 0. Returned are ``conv_id`` (the
    smallest that begins so), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (over the subtree, the code points of each node's last text for every conversation
    but one) and ``ends_sha256``. Without conversations there are no nodes. Other columns are ignored.
    """
    place = F.col("place").cast("long")
    hashed = saved(
        turns.select(
            "conv_id",
            place.alias("depth"),
            F.floor(place / BLOCK).alias("block"),
            F.xxhash64(place, "role", "text").alias("own_a"),
            F.xxhash64(F.lit("second"), "text", "role", place).alias("own_b"),
            F.length("text").cast("long").alias("size"),
        ),
        "hashed-turns",
    )
    ends = hashed.select("conv_id", "depth", "own_a", "own_b", "size")
    if conversations is not None:
        none = [F.lit(0).cast("long").alias(c) for c in ("depth", "own_a", "own_b", "size")]
        ends = ends.unionAll(conversations.select(F.col("conv_id").cast("long"), *none))
    ends = ends.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"), F.sum("size").alias("size")
    )
    ends = saved(ends, "conversation-ends")
    sequences = ends.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("size").alias("size")
    )
    # Beginnings of each distinct sequence; ``above`` is the text before the last turn.
    kept = hashed.join(sequences.select("conv_id"), "conv_id", "left_semi")
    begun = running(kept, [F.col("depth")], {"read": F.col("size")}, {"a": F.col("own_a"), "b": F.col("own_b")})
    begun = begun.select("conv_id", *NODE, (F.col("read") - F.col("size")).alias("above"), "own_a", "own_b")
    zero = [F.lit(0).cast("long").alias(c) for c in (*NODE, "above", "own_a", "own_b")]
    begun = saved(begun.unionAll(sequences.select("conv_id", *zero)), "beginnings")

    owners = begun.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.first("above").alias("above"))
    owned = owners.groupBy("conv_id").agg(F.min("depth").alias("from"), F.min_by("above", "depth").alias("from_above"))
    parents = begun.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"),
        F.col("a").bitwiseXOR(F.col("own_a")).alias("a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("b"),
    )
    leaves = sequences.join(parents.distinct(), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    known = sequences.select("conv_id", "weight", "size").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    below = F.col("size") - F.col("above")
    own = F.when(F.col("depth") >= F.col("from"), below).otherwise(F.coalesce(F.col("size") - F.col("from_above"), F.lit(0)))
    nodes = begun.join(known, "conv_id").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min_by("from", "conv_id").alias("from"),
        F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves"),
        F.sum(F.col("weight") * below - own).alias("saved_tokens"),
        F.first(F.col("a").bitwiseXOR(F.col("own_a"))).alias("parent_a"),
        F.first(F.col("b").bitwiseXOR(F.col("own_b"))).alias("parent_b"),
    )
    nodes = saved(nodes, "nodes")
    upper = F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    children = nodes.where("depth > 0").groupBy(upper.alias("node")).agg(F.count("*").alias("n_children"))
    children = children.select("node.*", "n_children")
    # A sequence's first own node hangs below another's; all its later ones below its own.
    first = nodes.where("depth > 0 and depth = from").select("conv_id", upper.alias("node"))
    other = nodes.select(F.struct(*NODE).alias("node"), F.col("conv_id").alias("branches_from"))
    total = max(1, first.count())
    branches = hot_key_join(first, other, "node", "inner", max(10_000, total // 10_000), max(10_000, total // 10_000))
    branches = branches.select("conv_id", F.col("node.depth").alias("above"), "branches_from")
    parent = F.when(F.col("depth") == 0, F.lit(None)).when(F.col("depth") == F.col("above") + 1, F.col("branches_from"))
    return (
        nodes.join(children, NODE, "left")
        .join(end_lists(ends.select("conv_id", *NODE)), NODE, "left")
        .join(branches, "conv_id", "left")
        .select(
            "conv_id",
            "depth",
            parent.otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """:func:`trie` of ``conversations`` (conv_id, turn, role, text), ordered by :func:`placed_turns`."""
    return trie(placed_turns(conversations))
