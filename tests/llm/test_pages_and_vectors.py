"""Archives survive damage, and the vector search finds what brute force finds."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np

from revlens.llm import neighbours, warc


def record(n: int, payload: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\n"
    head += f"WARC-Payload-Digest: sha1:{warc.digest(payload)}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def test_salvage_goes_on_after_damage():
    records = [record(i, f"page {i} WARC/1.1 inside".encode()) for i in range(5)]
    damaged = records[1].replace(b"page 1", b"page X")  # made-up damage: the digest no longer fits
    plain = records[0] + damaged + b"junk" + records[2]
    packed = b"".join(map(gzip.compress, records[3:]))
    broken = gzip.compress(records[1])[:-9]  # made-up damage after the whole record
    found = list(warc.salvage(plain + broken + packed))
    assert [p for _, _, h, p in found if h] == [f"page {i} WARC/1.1 inside".encode() for i in (0, 2, 1, 3, 4)]
    gaps = [(a, a + n) for a, n, h, _ in found if h is None]
    assert gaps[0] == (len(records[0]), len(records[0]) + len(damaged) + 4) and len(gaps) == 2
    assert sum(n for _, n, _, _ in found) == len(plain + broken + packed)
    assert list(warc.salvage(b"")) == []


def test_digests_are_read_in_every_common_form():
    payload = b"some page"
    own = record(1, payload)
    base32, hexadecimal = warc.digest(payload).encode(), hashlib.sha1(payload).hexdigest().encode()
    for form in (base32.lower(), hexadecimal, hexadecimal.upper(), b"of no known form"):
        found = list(warc.salvage(own.replace(base32, form)))
        assert [p for _, _, _, p in found] == [payload]
    wrong = own.replace(base32, hexadecimal[::-1])  # made-up damage: another payload's digest
    assert [h for _, _, h, _ in warc.salvage(wrong)] == [None]


def test_gaps_are_logged_one_by_one(spark, scratch_dir, caplog):
    lost = b"made-up damage"
    with open(f"{scratch_dir}/a.warc", "wb") as file:
        file.write(record(1, b"x") + lost + record(2, b"y") + lost)
    assert warc.log_gaps(warc.read_archives(spark, scratch_dir)).count() == 2
    assert f"{len(lost)} bytes at {len(record(1, b'x'))} in file:" in caplog.text


def test_archives_round_trip(spark, scratch_dir):
    pages = [(3, "u\r\n3", "same é"), (1, None, "same é"), (2, "u", None), (5, "u", ""), (None, "u", "alone"), (6, "u", "x\r\n\r\ny" * 999)]
    path = scratch_dir + "/archives"
    warc.write_archives(spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string"), path, 2)
    rows = warc.with_revisited_sizes(warc.read_archives(spark, path)).collect()
    got = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows}
    name = lambda i: None if i is None else f"<urn:page:{i}>"
    expected = set()
    for i, _, html in pages:
        payload, first = (html or "").encode(), {3: 1, 5: 2}.get(i)
        kind = "revisit" if first else "response"
        expected.add((name("" if i is None else i), kind, name(first), len(payload), warc.digest(payload)))
    assert got == expected and len(rows) == 7
    assert warc.log_gaps(warc.read_archives(spark, path)).count() == 0


def test_search_finds_the_true_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((1500, 48)) * draw.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[10:20] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 48), (2002, [1.0, None]), (2003, [float("nan")] * 48), (2004, [1.0] * 3)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    index = neighbours.build_index(table)
    assert index.count() == 1500
    for block in (4096, 20):
        got = neighbours.search(index, index.where("vec_id % 20 = 0 or vec_id = 12"), 10, block).collect()
        found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
        hits, exact = 0, vectors.astype(np.float64)
        queries = sorted({q for q, _ in found})
        assert len(queries) == 76 and len(got) == 760
        for q in queries:
            scores = exact @ exact[q]
            order = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 9))) if i != q][:10]
            own = [found[q, r][0] for r in range(1, 11)]
            hits += len(set(own) & set(order))
            assert all(abs(found[q, r][1] - scores[found[q, r][0]]) < 1e-9 for r in range(1, 11))
        assert hits >= 0.98 * 760
    assert neighbours.search(neighbours.build_index(table.limit(0)), index, 5).count() == 0


def test_records_before_the_damage_in_a_shared_member_are_kept():
    """The records and their damage are made up."""
    draw = random.Random(1)
    bodies = [bytes(draw.choices(b"abcdefgh", k=3000)) for _ in range(40)]
    head = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 3000\r\n\r\n"
    data = gzip.compress(b"".join((head % warc.digest(b)).encode() + b + b"\r\n\r\n" for b in bodies))
    middle = len(data) // 2
    for damaged in (data[:middle], data[:middle] + b"\xff" * 400 + data[middle + 400 :]):
        found = list(warc.salvage(damaged + gzip.compress(b"")))
        kept = [payload for _, _, headers, payload in found if headers is not None]
        assert len(kept) >= 18 and kept == bodies[: len(kept)]
        assert any(headers is None for _, _, headers, _ in found)
