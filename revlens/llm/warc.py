"""Web archives (WARC): writing pages with revisit records, and reading archives that may be damaged.

The reader checks every record: version line, headers, length, the blank lines after the block and, where the payload
is present, its digest. After a failed check it searches for the next version line or gzip member, goes on from there
and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
VERSION, MEMBER = b"WARC/1.", b"\x1f\x8b\x08"
#: A gzip member without content. The text writer puts it after each record's own member.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SCANNED = (
    "file string, offset long, length long, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(content: Column) -> Column:
    """The base32 SHA-1 of a binary column: five hexadecimal digits at a time make four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(content), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, per_file: int = 1000) -> None:
    """Write one gzipped record per row of ``pages`` (page_id, url, html) to new WARC files under ``path``.

    The payload is the html in UTF-8; NULL counts as empty. Of equal payloads the smallest page_id is written as a
    response and the others as revisits that refer to it. Rows without a page_id revisit such a response, or are
    responses where no equal payload has an id. Repeated rows give repeated records. Files hold ``per_file`` records
    at most, each a gzip member of its own, so that damage to one leaves the others readable.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(
        F.col("page_id").cast("string").alias("id"),
        F.col("page_id"),
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]", " ").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
    )
    repeated = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = repeated.where((F.col("n") > 1) & F.col("first").isNotNull()).drop("n")
    rows = pages.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce("id", F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.col("url"),
        F.date_format(F.current_timestamp(), "'\r\nWARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: <urn:page:"),
                F.col("first").cast("string"),
                F.lit(">"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        length.cast("string"),
        F.lit(END + HTTP_HEAD),
    )
    record = F.concat(head, F.when(revisit, "").otherwise(F.col("payload").cast("string")), F.lit(END))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [gzip.compress(r.as_py(), 6, mtime=0) for r in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = rows.select(record.cast("binary").alias("record")).mapInArrow(compress, "member binary")
    writer = members.select(F.col("member").cast("string").alias("value")).write.option("maxRecordsPerFile", per_file)
    writer.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path)


def parse_record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | None:
    """The record at ``at``: where it ends, its headers in lower case and its payload; None if a check fails."""
    blank = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or blank < 0:
        return None
    lines = data[at:blank].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return None
    end = blank + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    payload = data[blank + 4 : end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    claimed = stated_sha1(headers)
    if headers.get("warc-type") != "revisit" and claimed and claimed != digest(payload):
        return None
    return end + 4, headers, payload


def stated_sha1(headers: dict[str, str]) -> str | None:
    """The payload's SHA-1 by the headers, in upper-case base32; None without one.

    Archives also write it in lower case or as hexadecimal digits. Other algorithms and forms are not checked.
    """
    algorithm, _, value = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.strip().lower() not in ("sha1", "sha-1"):
        return None
    value = value.strip().upper()
    if re.fullmatch("[0-9A-F]{40}", value):
        return base64.b32encode(bytes.fromhex(value)).decode()
    return value if re.fullmatch("[A-Z2-7]{32}", value) else None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def inflate(data: bytes, at: int) -> tuple[bytes, int | None]:
    """The content of the gzip member at ``at``, up to any damage, and where the member ends; None if it is damaged."""
    member, parts, step = zlib.decompressobj(31), [], 1 << 16
    while at < len(data) and not member.eof:
        before = member.copy() if step > 1 else member
        try:
            parts.append(member.decompress(data[at : at + step]))
        except zlib.error:
            if step == 1:
                break
            member, step = before, 1  # byte by byte up to the damage
            continue
        at = min(at + step, len(data))
    return b"".join(parts), at - len(member.unused_data) if member.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(offset, length, headers, payload) of every readable record; headers are None for a gap of unreadable bytes.

    A gzip member counts as one stretch of the file; all records within it have its offset and length.
    Records before the damage in a member are kept, with length 0, since all bytes of that member count as a gap.
    """
    at, gap = 0, None
    while at < len(data):
        found: list[tuple[dict[str, str] | None, bytes]] = []
        end = at
        if data.startswith(MEMBER, at):
            inner, whole = inflate(data, at)
            end = whole or at
            found = [(headers, payload) for _, _, headers, payload in salvage(inner)]
        elif record := parse_record(data, at):
            end, found = record[0], [record[1:]]
        if end > at:
            if gap is not None:
                yield gap, at - gap, None, b""
                gap = None
            for headers, payload in found:
                yield at, end - at, headers, payload
            at = end
            continue
        gap = at if gap is None else gap
        nexts = [n for n in (data.find(VERSION, at + 1), data.find(MEMBER, at + 1)) if n >= 0]
        for headers, payload in found:
            if headers is not None:
                yield at, 0, headers, payload
        at = min(nexts, default=len(data))
    if gap is not None:
        yield gap, len(data) - gap, None, b""


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record and every gap of the archives under ``path``, plain or gzipped; gaps have the record_type ``gap``.

    ``payload`` False leaves that column NULL; digest and size are those of the payload either way, but for revisits,
    which carry the digest alone.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in SCANNED.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names
            )

        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, held = [], 0
                for offset, length, headers, body in salvage(content.as_py()):
                    if headers is None:
                        rows.append((file, offset, length, "gap", *[None] * 6))
                        continue
                    kind, revisit = headers.get("warc-type"), headers.get("warc-type") == "revisit"
                    known = stated_sha1(headers)
                    rows.append((
                        file, offset, length, kind, headers.get("warc-record-id"), headers.get("warc-refers-to"),
                        headers.get("warc-target-uri"), known or (headers.get("warc-payload-digest") if revisit else digest(body)),
                        None if revisit else len(body), body if payload and not revisit else None,
                    ))
                    held += len(body) if payload else 0
                    if held > 1 << 24:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")
    return files.mapInArrow(scan, SCANNED)


def with_revisited_sizes(records: DataFrame) -> DataFrame:
    """``records`` with the payload size of the response that has the same digest filled in for revisits."""
    known = records.where("record_type = 'response'").groupBy("payload_digest")
    known = known.agg(F.max("payload_bytes").alias("response_bytes"))
    sized = records.join(known, "payload_digest", "left")
    return sized.withColumn("payload_bytes", F.coalesce("payload_bytes", "response_bytes")).drop("response_bytes")


def log_gaps(scanned: DataFrame) -> DataFrame:
    """The gaps of a scan (file, offset, length), each with a warning in the log, and one for their total."""
    gaps = scanned.where("record_type = 'gap'").select("file", "offset", "length")
    found = gaps.agg(F.count("*").alias("n"), F.sum("length").alias("bytes")).first()
    if found["n"]:
        for gap in gaps.toLocalIterator():
            LOG.warning("Unreadable: %d bytes at %d in %s", gap["length"], gap["offset"], gap["file"])
        LOG.warning("Quarantined %d gaps with %d unreadable bytes", found["n"], found["bytes"])
    return gaps
