"""Web archives as seekable Zstandard bundles.

Each archive file is a series of independent Zstandard frames of some hundred
kilobytes, followed by a record index (record id to frame and offset inside
it) and a seek table (sizes of all frames). One record is read by
decompressing one frame. Index and table sit in skippable frames, so any
Zstandard tool still unpacks the whole file.

Spark's text writer stores the frames, one row each, on whatever storage the
session can reach, with its usual commit protocol. It ends rows with a
separator byte; every frame group here ends with that byte, which is the last
one of the seek table's magic number. A task starts a new file after a set
number of groups, so an archive is read back in one piece however large the
task's share of the pages is.

Pages with equal payloads are stored once: the page with the largest id is a
``response`` record, the others are ``revisit`` records that point to it.

Defined results: null html is an empty payload; rows repeated with the largest
id are all responses; a null url is an empty target; an empty table writes no
records; other columns play no part.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.session import scratch_path

from .common import stored

#: Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 512 << 10
#: Frame groups in one archive file, index and seek table included.
FILE_GROUPS = 500
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
LAST = b"\x8f"  # of every frame group; written by Spark as the row separator
DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit holds only the HTTP header of its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join((url or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _skippable(content: bytes) -> bytes:
    return struct.pack("<II", SKIPPABLE, len(content)) + content


class BundleWriter:
    """Turns records into frame groups, then the index and the seek table."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes = frame_bytes
        self.pack = zstandard.ZstdCompressor(level=3)
        self.held, self.size = [], 0
        self.frames: list[tuple[int, int]] = []  # compressed and plain size of each
        self.index: list[tuple[str, int, int]] = []  # record id, frame, offset in it

    def add(self, name: str, content: bytes) -> Iterator[bytes]:
        self.index.append((name, len(self.frames), self.size))
        self.held.append(content)
        self.size += len(content)
        if self.size >= self.frame_bytes:
            yield self._frame()

    def _frame(self) -> bytes:
        packed, pad = self.pack.compress(b"".join(self.held)), _skippable(LAST)
        self.frames += [(len(packed), self.size), (len(pad), 0)]
        self.held, self.size = [], 0
        return packed + pad

    def finish(self) -> Iterator[bytes]:
        if self.held:
            yield self._frame()
        index = _skippable(self.pack.compress(json.dumps(self.index).encode()) + LAST)
        self.frames.append((len(index), 0))
        yield index
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        yield _skippable(table + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))


class Bundle:
    """Random access to the records of one archive."""

    def __init__(self, content: bytes):
        self.content = memoryview(content)
        count, _, magic = struct.unpack("<IBI", self.content[-9:])
        if magic != SEEKABLE:
            raise ValueError("The archive has no seek table at its end")
        sizes = struct.unpack(f"<{2 * count}I", self.content[-9 - 8 * count : -9])
        self.starts, at = [], 0
        for size in sizes[::2]:
            self.starts.append((at, at + size))
            at += size
        self.plain = sizes[1::2]
        low, high = self.starts[-1]
        self.places = {name: (frame, offset) for name, frame, offset in json.loads(zstandard.decompress(self.content[low + 8 : high - 1]))}

    def frame(self, k: int) -> bytes:
        return zstandard.decompress(self.content[slice(*self.starts[k])], max_output_size=self.plain[k])

    def record(self, name: str) -> tuple[dict[str, str], bytes]:
        """One record by its id: its frame alone is decompressed."""
        frame, offset = self.places[name]
        return next(parse(self.frame(frame), offset))

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        for k, size in enumerate(self.plain):
            if size:
                yield from parse(self.frame(k))


def parse(content: bytes, at: int = 0) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC records from ``at`` on: header fields (lower case names) and block."""
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in content[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, content[start:at]
        at += 4


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, frame_bytes: int = FRAME_BYTES, file_groups: int = FILE_GROUPS) -> None:
    """Write one record for each page into archives of at most ``file_groups`` frame groups under ``path``."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.withColumn("sha", F.sha1("html"))
    copies = keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    keyed = keyed.join(stored(copies, "repeated-payloads"), "sha", "left").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(frame_bytes)
        give = lambda group: pa.RecordBatch.from_arrays([pa.array([group[:-1]], pa.binary())], ["value"])
        for batch in batches:
            for page_id, url, page, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                payload, name = page.as_py().encode(), page_id.as_py()
                for group in writer.add(record_id(name), record(name, url.as_py(), payload, payload_digest(payload), refers_to.as_py())):
                    yield give(group)
                    if len(writer.frames) >= 2 * (file_groups - 2):  # each group is a frame and its padding; two more close the file
                        yield from map(give, writer.finish())
                        writer = BundleWriter(frame_bytes)
        if writer.index:
            yield from map(give, writer.finish())

    frames = keyed.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    frames.write.option("maxRecordsPerFile", file_groups).option("encoding", "ISO-8859-1").option("lineSep", LAST.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record under ``path``: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    Payloads of response records are checked against their digests.
    """
    number = lambda name: int(name[10:-1]) if name and name != record_id(None) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                if not len(content.as_buffer()):
                    continue
                rows = []
                for fields, block in Bundle(content.as_buffer()).records():
                    http, payload = block.split(b"\r\n\r\n", 1)
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    rows.append((number(fields["warc-record-id"]), fields["warc-target-uri"], size, digest, fields["warc-type"], number(fields.get("warc-refers-to"))))
                types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived(pages: DataFrame, **options) -> DataFrame:
    """Write the pages to fresh archives in shared storage and read every record back."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, **options)
    return read_archives(pages.sparkSession, path)
