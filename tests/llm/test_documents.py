"""Corpus operators against brute force, on small tables with NULLs, empty and repeated rows. All texts are made up."""

from __future__ import annotations

import os
import pickle
import random
import tempfile
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revlens.llm import contamination, packing, quality, repeated_text, sharding, simhash, toxicity
from revlens.llm import language_model as lm

DOCS = "doc_id long, text string, nth string, shard string"


def texts(seed: int, n: int = 60) -> list[tuple]:
    """Made-up texts that share passages, with copies, NULLs, empty texts, a long text and repeated rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    shared = [" ".join(word() for _ in range(25)) for _ in range(4)]
    rows = []
    for i in range(n):
        parts = [" ".join(word() for _ in range(draw.randint(0, 30)))]
        if draw.random() < 0.6:
            parts.insert(draw.randint(0, 1), draw.choice(shared)[draw.randint(0, 40) :])
        rows.append((i, " ".join(parts), "x", None))
    rows += [(n, None, None, None), (n + 1, "", "x", "y"), (n + 2, "ab " * 3000, "x", "y"), (None, rows[3][1], "x", "y")]
    return [*rows, rows[5], rows[n], (n + 3, rows[7][1], "x", "y")]


def test_repeated_text_matches_brute_force(spark):
    rows, length = texts(1), 50
    first: dict[bytes, float] = {}
    order = lambda i: float("inf") if i is None else i
    contents = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, b in contents:
        for p in range(len(b) - length + 1):
            first[b[p : p + length]] = min(order(i), first.get(b[p : p + length], float("inf")))
    expected = []
    for i, b in contents:
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if first[b[p : p + length]] < order(i):
                gone[p : p + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected.append((i, kept, len(b), sum(gone), len(bytes(gone).replace(b"\0", b" ").split())))
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, DOCS), length, block_bytes=2000)
    assert {"nth", "shard"} <= set(got.columns)
    found = [(r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    assert sum(e[3] for e in expected) > 500
    assert repeated_text.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_contamination_matches_brute_force(spark):
    rows = texts(2)
    items = [(i, " ".join((t or "").split()[:14])) for i, t, *_ in rows[:20]] + [(90, "ab"), (91, None), (None, "zz top"), (3, "")]
    expected = []
    for i, t, *_ in rows:
        words, hit, found = contamination.words_of(t), set(), set()
        for item, text in items:
            w = contamination.words_of(text)
            size = min(10, len(w))
            windows = {tuple(w[a : a + size]) for a in range(len(w) - size + 1)} if w else set()
            for p in range(len(words) - size + 1):
                if tuple(words[p : p + size]) in windows:
                    hit |= set(range(p, p + size))
                    found.add(item)
        expected.append((i, len(words), len(hit), sorted(found, key=str)))
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 25, 400):
        got = contamination.find_matches(docs, benchmark, block_bytes=block, shard_words=300)
        got = got.withColumn("n_hit", contamination.matched_words())
        found = [(r.doc_id, r.n_words, r.n_hit, sorted({m.item for m in r.matches}, key=str)) for r in got.collect()]
        assert sorted(map(repr, found)) == sorted(map(repr, expected))
    clean = contamination.decontaminate(docs, benchmark)
    assert clean.count() == sum(e[2] == 0 for e in expected) and clean.columns == docs.columns


def test_fuzzy_keys_meet_within_three_bits():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 64, 2000, dtype=np.uint64)
    near = prints.copy()
    for i in range(len(near)):
        for bit in draw.choice(64, i % 4, replace=False):
            near[i] ^= np.uint64(1) << np.uint64(bit)
    fuzzy = simhash.fuzzy_keys(prints)[0], simhash.fuzzy_keys(near)[1]
    keys = [[set(side[1][side[0] == i]) for i in range(len(prints))] for side in fuzzy]
    assert all(a & b for a, b in zip(*keys, strict=True))
    others = set(simhash.fuzzy_keys(draw.integers(0, 1 << 64, 5000, np.uint64))[1][1])
    assert sum(k in others for k in fuzzy[0][1]) <= 2


def test_near_duplicate_groups_match_brute_force(spark):
    rows = texts(4)
    rows += [(200 + i, rows[i][1] + (" tail" if i % 2 else ""), "x", "y") for i in range(20)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints: dict[int, int | None] = {}
    for i, t, *_ in rows:
        p = simhash.fingerprint(t)
        prints[p] = min((x for x in (i, prints.get(p)) if x is not None), default=None)
    group = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {p: new if g == old else g for p, g in group.items()}
    least: dict[int, int] = {}
    for p, g in group.items():
        least[g] = min(prints[p], least.get(g, prints[p]))
    expected = [(i, least[group[simhash.fingerprint(t)]]) for i, t, *_ in rows]
    assert sorted(map(repr, ((r.doc_id, r.component_id) for r in got))) == sorted(map(repr, expected))


def test_fingerprint_keys_are_never_sent_whole_to_every_task(spark, capsys):
    classes = spark.createDataFrame([(1, 5), (2, 7)], "id long, fingerprint long").coalesce(1)
    path = tempfile.mkdtemp() + "/classes"
    classes.write.parquet(path)
    simhash.links(spark.read.parquet(path)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_packing_keeps_every_token_and_wastes_little(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [*texts(5), (500, "it's  two spaces\n\n and <|endoftext|> in text", "x", "y"), (501, " lead\t tabs  ", "x", "y")]
    pieces = packing.token_pieces(spark.createDataFrame(rows, DOCS), path, capacity=256)
    packed = packing.pack(pieces, 256).collect()
    exact = Tokenizer.from_file(path)
    joined: dict = {}
    for r in sorted(packed, key=lambda r: r.piece):
        joined.setdefault(r.doc_id, {}).setdefault(r.piece, bytes(r.ids))
    for i, text, *_ in rows:
        ids = exact.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(joined[i][p] for p in sorted(joined[i])) == np.array(ids, "<u4").tobytes()
    places: dict = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= -(-sum(r.length for r in packed) // 256) + 2
    assert packing.pack(pieces.limit(0), 256).count() == 0


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shards_are_balanced_and_gapless(spark, slack):
    rows = [(i, str(i)) for i in range(500)] + [(None, "n")] * 40 + [(7, "7")] * 30
    got = sharding.shard_rows(spark.createDataFrame(rows, "id long, slot string"), "id", 7, slack=slack).collect()
    slots: dict = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes) - min(sizes) <= 1 if slack == 0 else max(sizes) <= 1.1 * len(rows) / 7 + 1


def test_ring_growth_moves_arcs_only_to_the_new_shard():
    (old, owners), (new, grown) = sharding.ring(6), sharding.ring(7)
    keys = np.random.default_rng(1).integers(0, 1 << 32, 5000)
    before = owners[np.searchsorted(old, keys) % len(old)]
    after = grown[np.searchsorted(new, keys) % len(new)]
    assert set(after[before != after]) == {6} and (before != after).mean() < 0.3


def test_classifiers_separate_held_out_texts(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words = [draw.choice(["river", "stone", "cloud", "green", "walks", "slow"]) for _ in range(draw.randint(5, 60))]
        noisy, rude = i % 4 == 0, i % 3 == 0
        if rude:
            words[draw.randrange(len(words))] = draw.choice(["insultone", "insulttwo"])
        rows.append((i, " ".join(w + "$%#" * noisy for w in words), "x", None))
        labels.append((i, int(not noisy), int(rude)))
    docs = spark.createDataFrame([*rows, (None, None, "x", "y"), (900, "", "x", "y")], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (q, t) for i, q, t in labels}
    for module, column in ((quality, 0), (toxicity, 1)):
        got = module.classify(docs, marks).collect()
        assert len(got) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
        held = [r for r in got if r.held_out and r.doc_id in truth]
        assert np.mean([r.predicted == truth[r.doc_id][column] for r in held]) > 0.95
        assert module.classify(docs, marks.limit(0)).count() == 602


def test_packing_takes_a_length_fewer_times_than_fits():
    counts = np.zeros(2049, np.int64)
    counts[[840, 512, 389, 307]] = 2
    assert sum(n for _, n in packing.complete_bins(counts, 2048)) == 2


def test_packing_leaves_branches_that_a_better_solution_outdates():
    by_length = {128: 2, 512: 4, 576: 4, 640: 4, 704: 1, 768: 2, 832: 4, 1024: 3, 1216: 2, 1600: 4, 1728: 3, 1856: 3, 1984: 1}
    counts = np.zeros(2049, np.int64)
    counts[list(by_length)] = list(by_length.values())
    solution = packing.complete_bins(counts, 2048)
    assert {s: sum(dict(f).get(s, 0) * n for f, n in solution) for s in by_length} == by_length
    assert all(sum(size * n for size, n in filling) <= 2048 for filling, _ in solution)


def test_packing_finds_the_fewest_sequences_of_small_sets():
    def fewest(pieces: list[int], rooms: tuple[int, ...] = ()) -> int:
        if not pieces:
            return len(rooms)
        size, rest = pieces[0], pieces[1:]
        fits = {r: i for i, r in enumerate(rooms) if r >= size}
        ways = [fewest(rest, (*rooms[:i], r - size, *rooms[i + 1 :])) for r, i in fits.items()]
        return min([*ways, fewest(rest, (*rooms, 12 - size))])

    rng = random.Random(8)
    for _ in range(60):
        pieces = sorted((rng.randint(1, 12) for _ in range(rng.randint(0, 8))), reverse=True)
        solution = packing.complete_bins(np.bincount(pieces, minlength=13), 12)
        assert sum(n for _, n in solution) == fewest(pieces), pieces


def test_very_long_white_space_is_tokenised():
    encode = packing.Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    for text in (" " * 1_000_000, "a" + "\n" * 300_000 + "b"):
        assert encode.exact.decode(encode(text).tolist()) == text


def test_maximal_segments_match_the_definition():
    assert toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]), 0.0) == [(0, 1, 4.0), (2, 1, 3.0), (4, 7, 7.0)]


def test_random_segments_are_the_best_ones_and_those_beside_them():
    def plain(scores: list[float], start: int = 0) -> list[tuple[int, int, float]]:
        """The best stretch, then the same on both sides of it."""
        sums = np.r_[0, np.cumsum(scores)]
        best = max(((sums[j] - sums[i], i, j) for i in range(len(scores)) for j in range(i + 1, len(sums))), default=(0,))
        if best[0] <= 0:
            return []
        total, i, j = best
        return [*plain(scores[:i], start), (start + i, j - i, total), *plain(scores[j:], start + j)]

    draw = np.random.default_rng(3)
    for _ in range(200):
        weights = draw.normal(0.1, 1, draw.integers(0, 40)) * (draw.random() < 0.9)
        found, expected = toxicity.segments(weights, 0.1), plain(list(weights - 0.1))
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert np.allclose([f[2] for f in found], [e[2] for e in expected])


def test_language_model_beats_frequencies_on_held_out_texts(spark):
    draw = random.Random(7)
    after = {w: draw.sample("one two three four five six".split(), 2) for w in "one two three four five six".split()}
    rows = []
    for i in range(400):
        words = ["one"]
        for _ in range(draw.randint(5, 60)):
            words.append(draw.choice(after[words[-1]]))
        rows.append((i, " ".join(words), "x", None))
    docs = spark.createDataFrame([*rows, (None, None, "x", "y"), (401, "unseen Words", "x", "y")], DOCS)
    got = lm.score_documents(docs).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 402 and sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert all(r.n_known <= r.n_tokens for r in got)


def test_language_model_tells_words_of_a_class_apart_by_the_fourth_word_before(spark):
    draw = random.Random(3)
    text = lambda pairs: " ".join(
        " ".join([first, *(draw.choice("pqrstu") for _ in range(3)), last]) for first, last in pairs
    )
    rows = [(i, text(draw.choices([("left", "west"), ("right", "east")], k=30)), "x", None) for i in range(600)]
    rows += [(1000, text([("left", "west"), ("right", "east")] * 20), "x", None)]
    rows += [(1001, text([("left", "east"), ("right", "west")] * 20), "x", None)]
    score = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert score[1000] > score[1001] + 10


def test_language_model_learns_from_rare_words_and_grows_with_the_vocabulary(spark):
    draw = random.Random(5)
    text = lambda words, swap=0: " ".join(f"w{w} {('west', 'east')[(w + swap) % 2]}" for w in words)
    rows = [(i, text(draw.choices(range(3000), [5] * 1500 + [1] * 1500, k=100)), "x", None) for i in range(1500)]
    rare = range(1500, 3000)
    rows += [(2000, text(rare), "x", None), (2001, text(rare, swap=1), "x", None)]
    score = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert score[2000] > score[2001] + 20
    (classes, size), (more_classes, larger) = lm.sizes_for(10**6), lm.sizes_for(10**7)
    assert more_classes > classes and larger > 3 * size


def test_language_model_keeps_its_weights_out_of_the_driver(spark):
    texts = [(i, "left west right east " * 20, "x", None) for i in range(50)]
    docs = spark.createDataFrame(texts, DOCS)
    model = lm.Model(lm.keys_of([b"left", b"west"]), np.ones(2), np.zeros(33, np.float32), np.zeros((32, 32), np.float32), 1 << 13)
    before = len(pickle.dumps(model))
    lm.train_round(docs, 4050, model, 0.15)
    assert len(pickle.dumps(model)) < before + 1000 < model.size
    model.load()
    assert model.weights.any() and model.member_weights.any()
    files = model.files
    lm.train_round(docs.limit(0), 4050, model, 0.15)
    assert model.files == files  # nothing to learn from leaves the weights as they are


def test_language_model_tokens_are_those_of_plain_splitting():
    texts = ["", " ", None, "One\ttwo  ONE\n", "\x0b\u00c4b\u00a0c\x1cd\x0c", "x"]
    distinct, which, sizes = lm.tokens_of(pa.array(texts)[1:])
    plain = [[*(text or "").encode().lower().split(), lm.END] for text in texts[1:]]
    assert [distinct[i] for i in which] == sum(plain, []) and sizes.tolist() == [len(own) for own in plain]


def test_group_sums_add_the_rows_of_each_group():
    sizes = np.array([1, 2, 7, 1, 64, 3])
    rows, at = np.arange(200.0).reshape(-1, 2), np.random.default_rng(1).integers(0, 100, sizes.sum())
    expected = [rows[part].sum(axis=0) for part in np.split(at, np.cumsum(sizes)[:-1])]
    assert np.array_equal(lm.group_sums(rows, at, sizes), expected)


def test_rare_tokens_are_counted_by_text():
    found = lm.rare_tokens([b"b", b"a", b"b", b"b", b"a"], np.array([0, 0, 3, 5, 5])).to_pylist()
    counts = [{r["token"]: r["times"] for r in text} for text in found]
    a, b = lm.key_of(b"a"), lm.key_of(b"b")
    assert counts == [{}, {a: 1, b: 2}, {a: 1, b: 1}, {}]
    assert lm.rare_tokens([], np.array([0, 0])).to_pylist() == [[]]
