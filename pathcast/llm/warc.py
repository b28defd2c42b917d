"""Write pages to WARC archives and read archives back, record by record.

Every record is a gzip member of its own. Archives are written and read through
Spark's file sources, so any store that Spark reaches will do. Archives made by
crawlers can be read too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.operators.relational import bounded_broadcast

# Payloads under this size are stored again rather than referred to.
LEAST_SHARED_BYTES = 100

# An archive ends after so many records, or earlier so that even the largest pages keep it under so many bytes.
RECORDS_PER_ARCHIVE = 2000
ARCHIVE_BYTES = 1 << 30

# Compressed bytes given to the decompressor at a time, and records returned at a time.
READ_BYTES = 1 << 16
RECORDS_AT_ONCE = 256

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit holds the HTTP header only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    header = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:none"),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        header |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new ``folder``.

    Of pages with equal content of at least ``LEAST_SHARED_BYTES`` the one with the
    smallest ``page_id`` is stored, and the others refer to it. Null content is
    empty. ``date`` is when the pages were fetched.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = pages.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint()
    placed = pages.join(bounded_broadcast(shared), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, RECORDS_AT_ONCE):
                part = batch.slice(at, RECORDS_AT_ONCE)
                members = [_record(*row, date) for row in zip(*(c.to_pylist() for c in part.columns))]
                # A member ends with a zero byte, the top byte of its length; the writer sets it between rows.
                # Longer records are followed by an empty member, which ends so too.
                whole = [m if m[-1] == 0 else m + gzip.compress(b"", mtime=0) for m in members]
                yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in whole], pa.binary())], ["member"])

    largest = pages.agg(F.max(F.octet_length("payload"))).first()[0] or 0
    records = max(1, min(RECORDS_PER_ARCHIVE, ARCHIVE_BYTES // (largest + 1)))
    placed.mapInArrow(compress, "member binary").select(F.col("member").cast("string")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", records).text(folder)


def members(archive: bytes) -> Iterator[bytes]:
    """The decompressed gzip members of an archive, one at a time."""
    at = 0
    while at < len(archive):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            piece = archive[at:at + READ_BYTES]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
        yield b"".join(parts)


def _check_digest(content: bytes, stated: str | None, record: str) -> None:
    """Compare content with a digest such as ``sha1:BASE32`` or ``sha256:hex``; unknown kinds are not compared."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower().replace("-", "") not in ("md5", "sha1", "sha256", "sha512"):
        return
    digest = hashlib.new(kind.lower().replace("-", ""), content).digest()
    if value.lower() not in (digest.hex(), base64.b32encode(digest).decode().lower(),
                             base64.b32encode(digest).decode().lower().rstrip("=")):
        raise ValueError(f"{record} does not match its digest")


def _page(record_id: str | None) -> int | None:
    """The page that a record made by ``write_archives`` holds."""
    named = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(named[1]) if named else None


def parse_record(record: bytes) -> dict:
    """A record's fields, framed by its content length; raises ValueError if it is damaged.

    The payload is what follows the HTTP header, or the whole block of a record
    without one, such as ``warcinfo``. Chunked payloads stay as they were sent, and
    only their block digest is checked, as crawlers differ on what the other covers.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode(errors="replace").split("\r\n")
    header = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/") or not header.get("content-length", "").isdecimal():
        raise ValueError("the record has no WARC header")
    length, name, kind = int(header["content-length"]), header.get("warc-record-id"), header.get("warc-type")
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("the record does not end where its length says")
    block, http, revisit = rest[:length], b"", kind == "revisit"
    _check_digest(block, header.get("warc-block-digest"), f"the block of {name}")
    payload = block
    if header.get("content-type", "application/http" if block.startswith(b"HTTP/") else "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    sent = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    size = int(sent[1]) if sent else None
    if revisit:
        digest = header.get("warc-payload-digest", "").removeprefix("sha256:") or None
    else:
        chunked = re.search(rb"(?i)\r\ntransfer-encoding: *[^\r]*chunked", http)
        whole = not chunked and "warc-truncated" not in header
        if whole and kind == "response" and size not in (None, len(payload)):
            raise ValueError(f"the payload of {name} is not as long as it says")
        if whole:
            _check_digest(payload, header.get("warc-payload-digest"), f"the payload of {name}")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return {"page_id": _page(name), "url": header.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": size, "payload_digest": digest, "refers_to": _page(header.get("warc-refers-to")),
            "payload": None if revisit else payload, "record_id": name, "refers_to_record": header.get("warc-refers-to")}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``; a damaged record fails the read.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``
    (SHA-256 in hex), ``refers_to``, ``payload``, which is null for revisits, ``record_id``
    and ``refers_to_record``. Records that ``write_archives`` did not make have a null
    ``page_id`` and ``refers_to``; their revisits keep the digest as it is stated, and
    their length if the HTTP header has it.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                       ("payload", pa.binary()), ("record_id", pa.string()), ("refers_to_record", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                found = []
                for record in filter(None, members(archive.as_py())):
                    found.append(parse_record(record))
                    if len(found) == RECORDS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(found, kinds)
                        found = []
                yield pa.RecordBatch.from_pylist(found, kinds)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary, record_id string, refers_to_record string")
