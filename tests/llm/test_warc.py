import base64
import gzip
import hashlib
import os

import pytest

from pathcast.llm import warc
from pathcast.llm.warc import members, parse_record, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"
LONG = "é" * 60
# Made-up pages: equal, empty, missing, large and imitating record markup.
PAGES = [(5, "http://a/\r\nX: y", LONG), (3, "http://b/ü", LONG), (9, None, LONG), (1, "u", "short"), (2, "u", "short"),
         (4, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n\0"), (8, "u", "x" * (1 << 24)), (10, "u", "a" * 300)]


def test_round_trip(spark, scratch):
    folder = f"{scratch}/archives"
    write_archives(spark.createDataFrame([(*page, "clash") for page in PAGES], SCHEMA), folder)
    got = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        revisit = html == LONG and page_id != 3
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload is None if revisit else bytes(row.payload) == payload


def test_damaged_records_are_refused():
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 1\r\n\r\nx"
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Target-URI: u\r\n" \
           "WARC-Payload-Digest: sha256:{}\r\nContent-Length: {}\r\n\r\n"
    good = hashlib.sha256(b"x").hexdigest()
    assert parse_record(head.format(good, len(http)).encode() + http + b"\r\n\r\n")["payload"] == b"x"
    for digest, length in (("00", len(http)), (good, len(http) - 1)):
        with pytest.raises(ValueError):
            parse_record(head.format(digest, length).encode() + http + b"\r\n\r\n")
    with pytest.raises(ValueError):
        list(members(gzip.compress(b"text")[:-9]))


def foreign(kind, content, **fields):
    """A made-up record as crawlers write them."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1b9>", **{k.replace("_", "-"): v for k, v in fields.items()},
              "Content-Length": len(content)}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + content + b"\r\n\r\n"


def test_archives_of_crawlers(spark, scratch):
    http = {"Content_Type": "application/http; msgtype=response", "WARC_Target_URI": "http://a/"}
    sha1 = lambda content: "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n1\r\nx\r\n0\r\n\r\n"
    records = [
        foreign("warcinfo", b"software: made up\r\n", Content_Type="application/warc-fields"),
        foreign("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", Content_Type="application/http; msgtype=request"),
        foreign("response", b"HTTP/1.1 200 OK\r\n\r\npage", WARC_Payload_Digest=sha1(b"page"), **http),
        foreign("response", chunked, WARC_Payload_Digest=sha1(b"x"), WARC_Block_Digest=sha1(chunked), **http),
        foreign("response", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\ncut", WARC_Truncated="length", **http),
        foreign("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", WARC_Payload_Digest=sha1(b"page"),
                WARC_Refers_To="<urn:uuid:1b8>", **http),
    ]
    os.makedirs(f"{scratch}/crawl")
    with open(f"{scratch}/crawl/a.warc.gz", "wb") as archive:
        archive.write(b"".join(map(gzip.compress, records)))
    got = read_archives(spark, f"{scratch}/crawl").collect()
    assert [(r.record_type, r.payload and bytes(r.payload)) for r in got] == [
        ("warcinfo", b"software: made up\r\n"), ("request", b""), ("response", b"page"),
        ("response", b"1\r\nx\r\n0\r\n\r\n"), ("response", b"cut"), ("revisit", None)]
    assert {(r.page_id, r.refers_to, r.record_id) for r in got} == {(None, None, "<urn:uuid:1b9>")}
    assert (got[5].refers_to_record, got[5].payload_digest, got[5].payload_bytes) == ("<urn:uuid:1b8>", sha1(b"page"), None)
    with pytest.raises(ValueError):
        parse_record(foreign("response", b"HTTP/1.1 200 OK\r\n\r\npage", WARC_Payload_Digest=sha1(b"other"), **http))


def test_large_pages_fill_several_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    pages = [(i, "u", f"{i}" * 300, "") for i in range(1, 10)] * 2  # repeated rows stay
    write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(1), f"{scratch}/split")
    assert len([name for name in os.listdir(f"{scratch}/split") if name.startswith("part-")]) == 6
    assert sorted(r.page_id for r in read_archives(spark, f"{scratch}/split").collect()) == sorted(page[0] for page in pages)


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []
