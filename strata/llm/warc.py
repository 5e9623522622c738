"""Web archives in seekable Zstandard files.

Records are grouped into frames that can be decompressed alone. After them, a skippable frame
maps each record's page to its frame and its offset there, and a seek table (the format that
Zstandard's own tools read) gives the sizes of all frames. A page whose payload was stored
before is a revisit record that refers to the first.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.files import read_files, write_files

#: Ends the seek table, and so the file.
END = bytes.fromhex("b1ea928f")
SKIPPABLE, SEEK_TABLE = 0x184D2A50, 0x184D2A5E
#: Bytes of records in a frame, and of compressed frames in a file, about.
FRAME, FILE = 1 << 20, 16 << 20
_INDEX = np.dtype([("page", "<i8"), ("frame", "<u4"), ("offset", "<u4")])
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: int, url: str, date: str, payload: bytes, digest: str, first: int | None) -> bytes:
    """A response record, or a revisit record if ``first`` names the page with the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at an offset of a frame, and the offset of the next one. Size and digest are
    those of the payload as it is stored; a revisit has only what its headers say."""
    body = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    start = data.index(b"\r\n\r\n", body) + 4
    http = dict(line.split(": ", 1) for line in data[body : start - 4].decode().split("\r\n")[1:])
    refers = head.get("WARC-Refers-To")
    payload = data[start:end] if refers is None else None
    if payload is None:
        size, digest = int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    found = {
        "page_id": int(head["WARC-Record-ID"][10:-1]),
        "url": head["WARC-Target-URI"],
        "record_type": head["WARC-Type"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": int(refers[10:-1]) if refers else None,
    }
    return found, end + 4


def bundle(frames: list[tuple[bytes, int]], index: list[tuple[int, int, int]]) -> bytes:
    """A file without its end mark, from compressed frames with their full sizes."""
    places = np.array(index, _INDEX).tobytes()
    skippable = struct.pack("<II", SKIPPABLE, len(places)) + places
    sizes = [*((len(frame), full) for frame, full in frames), (len(skippable), 0)]
    table = b"".join(struct.pack("<II", *size) for size in sizes)
    head = struct.pack("<II", SEEK_TABLE, len(table) + 9)
    return b"".join([*(frame for frame, _ in frames), skippable, head, table, struct.pack("<IB", len(sizes), 0)])


class Bundle:
    """Random access to the records in the bytes of a file."""

    def __init__(self, data: bytes):
        if data[-4:] != END:
            raise ValueError("not a seekable archive, or cut short")
        (count,) = struct.unpack_from("<I", data, len(data) - 9)
        sizes = np.frombuffer(data, "<u4", 2 * count, len(data) - 9 - 8 * count).reshape(-1, 2)
        self._data, self._ends = data, np.cumsum(sizes[:, 0].astype("i8")).tolist()
        self.frames = count - 1
        self.index = np.frombuffer(data[self._ends[-2] + 8 if count > 1 else 8 : self._ends[-1]], _INDEX)

    def frame(self, i: int) -> bytes:
        """The records of a frame."""
        return zstandard.decompress(self._data[self._ends[i - 1] if i else 0 : self._ends[i]])

    def records(self) -> Iterator[dict]:
        """All records in their order."""
        for i in range(self.frames):
            data, at = self.frame(i), 0
            while at < len(data):
                found, at = parse(data, at)
                yield found

    def find(self, pages: set[int]) -> Iterator[dict]:
        """The records of some pages; only their frames are decompressed."""
        wanted = self.index[np.isin(self.index["page"], list(pages))]
        for i in np.unique(wanted["frame"]):
            data = self.frame(int(i))
            for offset in wanted["offset"][wanted["frame"] == i]:
                yield parse(data, int(offset))[0]


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, date: datetime | None = None) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` (NULL: empty).

    Of equal payloads of at least ``revisit_from`` bytes, that of the smallest page is stored.
    Which ones are equal is settled on digests, so the payloads are shuffled once.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    digests = digests.where(F.col("size") >= revisit_from)
    stored = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = digests.join(stored, "digest").where("page_id > first").select("page_id", "first").distinct()
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        frames, index, records, size = [], [], [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page, url, text, digest, first = (value.as_py() for value in row)
                index.append((page, len(frames), size))
                records.append(record(page, url, stamp, text.encode(), base64.b32encode(digest).decode(), first))
                size += len(records[-1])
                if size >= FRAME:
                    frames.append((compress(b"".join(records)), size))
                    records, size = [], 0
                    if sum(len(frame) for frame, _ in frames) >= FILE:
                        yield pa.record_batch({"data": pa.array([bundle(frames, index)], pa.binary())})
                        frames, index = [], []
        if records:
            frames.append((compress(b"".join(records)), size))
        if frames:
            yield pa.record_batch({"data": pa.array([bundle(frames, index)], pa.binary())})

    joined = rows.join(again, "page_id", "left").select("page_id", "url", "html", "digest", "first")
    write_files(joined.mapInArrow(write, "data binary"), folder, END)


SCHEMA = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def read_archives(spark: SparkSession, folder: str, pages: set[int] | None = None) -> DataFrame:
    """The records of a folder, all or those of some pages. A revisit has no ``payload``, but
    the size and the digest (base32 SHA-1) of the one it refers to."""

    def read(batches):
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, SCHEMA.split(", "))])
        for batch in batches:
            for data in batch.column(0):
                file, some, size = Bundle(data.as_py()), [], 0
                for found in file.records() if pages is None else file.find(pages):
                    some.append(found)
                    size += found["payload_bytes"]
                    if size > 8 * FRAME:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some, size = [], 0
                yield pa.RecordBatch.from_pylist(some, schema)

    return read_files(spark, folder).select("content").mapInArrow(read, SCHEMA)
