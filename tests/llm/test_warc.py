"""Archives are read back as they were written, and damage is reported."""

import base64
import gzip
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from vitalspark.llm import warc

ROWS = [
    (1, "http://a.example/1", "<p>same</p>", "x"), (2, "http://a.example/2", "<p>same</p>", "x"),
    (5, None, "<p>same</p>", "x"), (3, "http://b.example/ a\r\nb", None, "x"), (4, "", "", "x"),
    (6, "http://c.example", "WARC/1.1\r\n\r\n é \0\0" * 3000, None), (7, "http://c.example", "\r\n\r\n", None),
    (8, "http://long.example", "abc" * (6 << 20), None),
]


def expected(rows, least):
    payload = {p: (h or "").encode() for p, _, h, _ in rows}
    out = {}
    for page, data in payload.items():
        largest = max(p for p, d in payload.items() if d == data)
        revisit = len(data) >= least and page < largest
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[str(page)] = (len(data), digest, "revisit" if revisit else "response", str(largest) if revisit else None)
    return out


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 300)
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, refers_to string")
    for least in (0, 1):
        folder = tempfile.mkdtemp() + "/archives"
        warc.write_archives(pages, folder, least)
        records = warc.read_archives(spark, folder, with_payload=True).collect()
        got = {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records}
        assert len(records) == len(ROWS) and got == expected(ROWS, least)
        assert {r.problem for r in records} == {None}
        full = {str(p): (h or "").encode() for p, _, h, _ in ROWS}
        assert all(bytes(r.payload) == (full[r.record_id] if r.record_type == "response" else b"") for r in records)
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(files) > 1
        assert gzip.open(f"{folder}/{files[0]}").read().startswith(b"WARC/1.1\r\n")


def test_damage_is_reported(spark):
    folder = tempfile.mkdtemp()
    good = warc.pack_record(1, "http://a", b"payload", None, "2020-01-01T00:00:00Z")
    changed = gzip.compress(gzip.decompress(good).replace(b"payload", b"PAYLOAD"))
    longer = gzip.compress(gzip.decompress(good) + b"more")
    with open(f"{folder}/a", "wb") as file:
        file.write(good + changed + longer + good[:-9])
    records = warc.read_archives(spark, folder).orderBy(F.monotonically_increasing_id()).collect()
    assert [r.problem for r in records] == [None, "wrong block digest", "wrong length", "the archive ends within a record"]


def test_no_pages(spark):
    folder = tempfile.mkdtemp() + "/none"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).collect() == []
