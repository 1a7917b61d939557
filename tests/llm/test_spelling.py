"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from revlens.llm import spelling

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(texts: list[str | None]) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    beside = {w: [x for x in words if near(w, x)] for w in words}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(beside[w]), words.get(form[w])))
    return sorted(out)


@pytest.fixture()
def texts() -> list[str | None]:
    # Invented words over few letters, so that many are near each other, with frequencies far apart.
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abé×B") for _ in range(rng.choice([5, 6, 7, 8]))) for _ in range(250)})
    texts = [" ".join([w] * int(5 ** rng.uniform(0.5, 4))) for w in words]
    return [*texts, None, "", "123 €", "x" * 70_000 + " " + "a-b", ("y" * 5_000 + "\t") * 6, ("y" * 5_001 + "\t") * 40]


def test_variants_equal_those_of_all_pairs(spark, texts):
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    found = spelling.group_variants(df)
    assert found.columns == COLUMNS
    assert sorted(tuple(r) for r in found.collect()) == plain_variants(texts)


def test_cells_and_blocks_lose_no_pair(spark, texts, monkeypatch):
    for name, value in (("CELL", 12), ("SEARCHES", 8), ("LEAF", 3)):
        monkeypatch.setattr(spelling, name, value)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(tuple(r) for r in spelling.group_variants(df).collect()) == plain_variants(texts)


def test_no_texts_give_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).collect() == []
