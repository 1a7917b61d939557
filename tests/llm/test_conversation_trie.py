"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from revlens.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_trie(rows: list[tuple], turnless: tuple[int, ...] = ()) -> list[tuple]:
    """Every node of the trie, by walking each conversation."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()} | {c: () for c in turnless}
    nodes = {convs[c][:d] for c in convs for d in range(len(convs[c]) + 1)}
    members = {n: [c for c, own in convs.items() if own[: len(n)] == n] for n in nodes}
    inner = {n[:-1] for n in nodes if n}
    out = []
    for n in nodes:
        subtree = [x for x in nodes if x[: len(n)] == n]
        ends = ",".join(map(str, sorted(c for c in convs if convs[c] == n)))
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x)
        parent = min(members[n[:-1]]) if n else None
        children = sum(1 for x in nodes if x and x[:-1] == n)
        leaves = sum(1 for x in subtree if x not in inner)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(members[n]), len(n), parent, len(members[n]), children, leaves, saved, digest))
    return sorted(out, key=repr)


def found(df) -> list[tuple]:
    assert df.columns == [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    ]
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def conversations() -> list[tuple]:
    # Invented turns from a tiny vocabulary, so that beginnings coincide; with NULLs, repeated turns and repeated rows.
    rng = random.Random(5)
    rows = []
    for conv_id in (*range(40), -7, 250_001, 250_002):
        for turn in range(rng.randint(1, 5)):
            text = rng.choice(["yes", "no", "né", "", None])
            rows.append((conv_id, rng.choice([turn, turn, turn, None]), rng.choice(["user", None]), text, "x", 1))
    return rows + rows[:6]


def test_trie_equals_the_plain_one(spark, conversations):
    df = spark.createDataFrame(conversations, SCHEMA)
    assert found(conversation_trie.conversation_trie(df)) == plain_trie(conversations)


def test_conversations_longer_than_a_block(spark, conversations, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 2)
    df = spark.createDataFrame(conversations, SCHEMA).repartition(5)
    assert found(conversation_trie.conversation_trie(df)) == plain_trie(conversations)


def test_conversations_without_turns_end_in_the_root(spark):
    rows = [(1, 0, "user", "hello", "", 0), (2, 0, "user", "hello", "", 0), (2, 1, "assistant", "what?", "", 0)]
    turns = conversation_trie.placed_turns(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(0,), (1,), (2,)], "conv_id long")
    assert found(conversation_trie.trie(turns, ids)) == plain_trie(rows, (0,))


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
