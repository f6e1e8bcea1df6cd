"""WARC archives written from and read into DataFrames, one gzip member per record.

The writer packs records into archives of a bounded size, each a file of its own in any store
that Spark can write. The reader goes through an archive once: it unpacks member by member,
takes as many bytes as the record's length says and checks its digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.batches import slices

#: Compressed bytes after which an archive is closed.
ARCHIVE_BYTES = 4 << 20
#: Bytes of an archive unpacked at a time.
CHUNK_BYTES = 64 << 10
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, "
    "payload_bytes bigint, payload_digest string, refers_to string, problem string"
)


def sha1(data: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers hold it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def pack_record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One gzip member: the full response, or a revisit that names the response it equals."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages that repeat another's payload: ``page_id`` and the ``refers_to`` they equal.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the largest id is the original.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.filter(F.octet_length(payload) >= min_bytes).select("page_id", F.sha1(payload).alias("digest"))
    originals = (
        keyed.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return keyed.join(originals, "digest").filter("page_id < refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``.

    A null page has an empty payload. A null url leaves its header out. Every file is a complete
    archive. Spark's text writer ends each with a zero byte: the last byte of a gzip member
    where its size is below 16 MiB, and padding that readers skip otherwise.
    """
    rows = pages.select("page_id", "url", "html").join(revisits(pages, min_bytes).distinct(), "page_id", "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        archive = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(members).removesuffix(b"\0")])], ["archive"])
        for batch in slices(batches, "html"):
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                members.append(pack_record(page, url, (html or "").encode(), refers_to, date))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    members, size = [], 0
        if members:
            yield archive()

    packed = rows.mapInArrow(run, "archive binary")
    packed.select(F.col("archive").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Unpack gzip members one after the other from a stream of chunks."""
    unpack, parts = None, []
    for chunk in chunks:
        while chunk:
            if unpack is None:
                chunk = chunk.lstrip(b"\0")
                if not chunk:
                    break
                unpack, parts = zlib.decompressobj(31), []
            parts.append(unpack.decompress(chunk))
            chunk = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack = None
    if unpack is not None:
        raise ValueError("the archive ends within a record")


def headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(member: bytes) -> tuple[dict, bytes]:
    """Fields and payload of a record; ``problem`` says what is wrong with it, if anything."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = headers(head)
    length = int(fields.get("content-length", -1))
    block = rest[: max(length, 0)]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    problem = None
    if not head.startswith(b"WARC/"):
        problem = "not a WARC record"
    elif length < 0 or rest[length:] != b"\r\n\r\n":
        problem = "wrong length"
    elif fields.get("warc-block-digest") not in (None, f"sha1:{sha1(block)}"):
        problem = "wrong block digest"
    elif kind == "response" and digest != sha1(payload):
        problem = "wrong payload digest"
    size = int(headers(http).get("content-length", len(payload))) if kind == "revisit" else len(payload)
    name = lambda key: fields[key].strip("<>").removeprefix(RECORD_ID) if key in fields else None
    return {
        "record_id": name("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": digest, "refers_to": name("warc-refers-to"), "problem": problem,
    }, payload


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """A row per record of all archives in ``folder``, with the payload if asked for.

    Damaged records are rows too, with the reason in ``problem``. An archive that can't be
    unpacked any further ends with a row that has only ``archive`` and ``problem``.
    """
    schema = pa.schema(
        [(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in re.findall(r"(\w+) \w+", RECORD_SCHEMA)]
        + [("payload", pa.binary())] * with_payload
    )

    def records(path: str, content: pa.Scalar) -> Iterator[dict]:
        data = memoryview(content.as_buffer())
        chunks = (bytes(data[i : i + CHUNK_BYTES]) for i in range(0, len(data), CHUNK_BYTES))
        try:
            for member in members(chunks):
                fields, payload = read_record(member)
                yield fields | {"archive": path} | ({"payload": payload} if with_payload else {})
        except (ValueError, zlib.error) as error:
            yield {"archive": path, "problem": str(error)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for row in records(path, content):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, RECORD_SCHEMA + ", payload binary" * with_payload)
