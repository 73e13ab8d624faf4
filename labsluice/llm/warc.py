"""Web archives as seekable Zstandard bundles.

Pages become WARC records. A bundle is a file of independent Zstandard frames
that hold about ``FRAME_BYTES`` of records each, so one record is read by
unpacking one frame. Two skippable frames follow: an index that maps record
identifiers to their frame and the offset in the unpacked frame, and the
seek table of the seekable format, which gives every frame's place. Any
Zstandard tool can unpack a bundle.

Among records with the same payload, the one with the smallest page id holds
it; the others are revisit records that name it. Page contents are never
gathered by payload: only digests are, and only those found twice go further.

Bundles are written by Spark's own committer on Spark's own storage.

Defined results for odd input: a null page is an empty payload; a null address
gets a substitute made from the page id; rows that repeat a page id of the
smallest kind hold their payload themselves; a page without an id always does
and is never referred to. An empty table gives no bundles.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsluice.llm.common import map_batches
from labsluice.operators.lineage import ScratchArea
from labsluice.sinks.storage import write_binary_rows

FRAME_BYTES = 1 << 18         # unpacked size from which a frame is closed
BUNDLE_BYTES = 1 << 24        # packed size from which a bundle is closed
CAPTURED = "1970-01-01T00:00:00Z"     # default where the time of capture isn't known
_SKIPPABLE_INDEX, _SKIPPABLE_TABLE = 0x184D2A50, 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, frame int, offset long")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record: str | None) -> int | None:
    value = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                captured: str = CAPTURED) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {captured}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Collects records into frames and closes with the index and the seek table."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes, self.packer = frame_bytes, zstandard.ZstdCompressor(level=3)
        self.data, self.table, self.index = bytearray(), [], []
        self.frame = bytearray()

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((record_id(page_id), len(self.table), len(self.frame)))
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.table.append((len(packed), len(self.frame)))
            self.data += packed
            self.frame = bytearray()

    def finish(self) -> bytes:
        self._close_frame()
        index = json.dumps(self.index).encode()
        self.data += struct.pack("<II", _SKIPPABLE_INDEX, len(index)) + index
        self.table.append((len(index) + 8, 0))
        rows = b"".join(struct.pack("<II", *row) for row in self.table)
        self.data += struct.pack("<II", _SKIPPABLE_TABLE, len(rows) + 9) + rows
        self.data += struct.pack("<IBI", len(self.table), 0, _SEEKABLE)
        return bytes(self.data)


class BundleReader:
    """Random access to the records of one bundle."""

    def __init__(self, data: bytes):
        self.data = data
        n, flags, magic = struct.unpack("<IBI", data[-9:])
        if magic != _SEEKABLE or flags:
            raise ValueError("not a seekable bundle")
        rows = struct.iter_unpack("<II", data[-9 - 8 * n:-9])
        self.places, at = [], 0
        for packed, size in rows:
            self.places.append((at, packed, size))
            at += packed
        start, packed, _ = self.places.pop()
        self.index = json.loads(data[start + 8:start + packed])

    def frame(self, number: int) -> bytes:
        start, packed, size = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.data[start:start + packed],
                                                       max_output_size=size)

    def find(self, page_id: int | None) -> tuple[dict[str, str], bytes]:
        """Headers and payload of one record; unpacks a single frame."""
        number, offset = next((f, o) for r, f, o in self.index if r == record_id(page_id))
        return parse_record(self.frame(number), offset)


def parse_record(frame: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers (of the record and of its HTTP message) and the payload."""
    end = frame.index(b"\r\n\r\n", offset)
    head = dict(x.split(": ", 1) for x in frame[offset:end].decode().split("\r\n")[1:])
    block = frame[end + 4:end + 4 + int(head["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    head |= {f"HTTP {k}": v for k, v in
             (x.split(": ", 1) for x in http.decode().split("\r\n")[1:])}
    return head, payload


def _write(captured: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(writer):
            # The last byte is the separator that the file writer adds.
            return pa.RecordBatch.from_arrays([pa.array([writer.finish()[:-1]], pa.binary())], ["content"])

        writer = BundleWriter()
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns)):
                page_id = page_id.as_py()
                payload = (html.as_py() or "").encode()
                writer.add(page_id, make_record(page_id, url.as_py(), payload, refers_to.as_py(), captured))
                if len(writer.data) >= BUNDLE_BYTES:
                    yield closed(writer)
                    writer = BundleWriter()
        if writer.index:
            yield closed(writer)
    return run


def write_bundles(pages: DataFrame, out_dir: str, scratch: ScratchArea, min_bytes: int = 0,
                  captured: str = CAPTURED) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to bundles in ``out_dir``.

    Equal payloads of at least ``min_bytes`` bytes are stored once.
    """
    html = F.coalesce("html", F.lit(""))
    digests = scratch.materialize(
        pages.where(F.col("page_id").isNotNull() & (F.octet_length(html) >= min_bytes))
        .select("page_id", F.sha2(html, 256).alias("digest")), "digests")
    shared = scratch.materialize(
        digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
        .where(F.col("refers_to") < F.col("_last")).drop("_last"), "shared")
    revisits = scratch.materialize(
        digests.join(shared, "digest").where(F.col("page_id") != F.col("refers_to"))
        .select(F.col("page_id").alias("_page"), "refers_to", F.col("digest").alias("_digest")).distinct(),
        "revisits")
    rows = (pages.select("page_id", "url", "html")
            .join(revisits, (F.col("page_id") == F.col("_page"))
                  & (F.sha2(html, 256) == F.col("_digest")), "left")
            .select("page_id", "url", "html", "refers_to"))
    bundles = map_batches(rows, _write(captured), "content binary")
    write_binary_rows(bundles, F.col("content"), _SEEKABLE >> 24, out_dir)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            reader = BundleReader(content.as_py())
            out: list[list] = [[] for _ in range(7)]
            opened, frame = -1, b""
            for record, number, offset in reader.index:
                if number != opened:
                    opened, frame = number, reader.frame(number)
                head, payload = parse_record(frame, offset)
                revisit = head["WARC-Type"] == "revisit"
                digest = (head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                          else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                row = (_page_id(record), int(head["HTTP Content-Length"]) if revisit else len(payload),
                       digest, head["WARC-Type"], _page_id(head.get("WARC-Refers-To")), number, offset)
                for column, value in zip(out, row):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, kinds)], [x.split()[0] for x in RECORDS.split(", ")])


def read_bundles(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per record of all bundles in ``out_dir``; digests are taken from what was read."""
    files = spark.read.format("binaryFile").load(out_dir).select("content")
    return map_batches(files, _read, RECORDS)
