"""Web pages as WARC 1.1 archives in seekable Zstandard files.

Records are grouped into frames that decompress on their own, and each file ends with the seek table of the
Zstandard seekable format, in a frame that plain decompressors skip. ``folder``/index is a Parquet table with
one row per record: its file, its frame and its place in the decompressed frame.

A payload is stored once: of pages with equal payloads the one with the largest id is a response, and the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.files import new_file, reading, writing

# A frame is closed once it holds this many bytes before compression.
FRAME_BYTES = 1 << 18
_SKIPPED_FRAME, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Compressed bytes that one task reads back, roughly.
TASK_BYTES = 64 << 20
_INDEX = "page_id long, file string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return "<urn:page:%s>" % ("" if page_id is None else page_id)


def _page_id(name: str) -> int | None:
    number = name[len("<urn:page:"):-1]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the response's HTTP header, and so the payload's length, but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", "WARC-Type: %s" % ("response" if refers_to is None else "revisit"),
            "WARC-Record-ID: %s" % _name(page_id), "WARC-Date: %s" % date]
    if url:
        head.append("WARC-Target-URI: %s" % quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    head.append("WARC-Payload-Digest: sha1:%s" % payload_digest(payload))
    if refers_to is not None:
        head += ["WARC-Refers-To: %s" % _name(refers_to), "WARC-Profile: %s" % _SAME_PAYLOAD]
    head += ["Content-Type: application/http; msgtype=response", "Content-Length: %d" % len(block)]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """A record's page id, type, digest, payload (None for a revisit), payload length and reference."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    response = warc["warc-type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError("damaged payload in record %s" % warc["warc-record-id"])
    return {"page_id": _page_id(warc["warc-record-id"]), "record_type": warc["warc-type"], "payload_digest": digest,
            "payload_bytes": int(_fields(http.decode().split("\r\n")[1:])["content-length"]),
            "refers_to": None if response else _page_id(warc["warc-refers-to"]),
            "payload": payload if response else None}


class _Archive:
    """One file, written frame by frame."""

    def __init__(self, path: str, out):
        self._path, self._out = path, out
        self._records: list[tuple[int | None, bytes]] = []
        self._size = self._at = 0
        self._frames: list[tuple[int, int]] = []

    def add(self, page_id: int | None, record: bytes) -> pa.RecordBatch | None:
        """Returns the index rows of a frame when this record completes it."""
        self._records.append((page_id, record))
        self._size += len(record)
        return self.end_frame() if self._size >= FRAME_BYTES else None

    def end_frame(self) -> pa.RecordBatch | None:
        if not self._records:
            return None
        frame = zstandard.compress(b"".join(r for _, r in self._records), 3)
        self._out.write(frame)
        sizes = [len(r) for _, r in self._records]
        n, starts = len(sizes), [0]
        for size in sizes[:-1]:
            starts.append(starts[-1] + size)
        rows = pa.record_batch({
            "page_id": pa.array([p for p, _ in self._records], pa.int64()), "file": [self._path] * n,
            "frame_start": [self._at] * n, "frame_bytes": [len(frame)] * n, "record_start": starts,
            "record_bytes": sizes})
        self._frames.append((len(frame), self._size))
        self._at += len(frame)
        self._records, self._size = [], 0
        return rows

    def write_seek_table(self) -> None:
        entries = b"".join(struct.pack("<II", *frame) for frame in self._frames)
        footer = struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPED_FRAME, len(entries) + len(footer)) + entries + footer)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id`` long, ``url``, ``html``) below ``folder`` (a new
    folder). A null html is an empty payload. Payloads under ``least_bytes`` are stored every time, as is a page
    without an id. ``date`` is the crawl time to note, now by default.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    holders = (pages.where(F.octet_length("html") >= least_bytes)
               .groupBy("digest").agg(F.max("page_id").alias("holder")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        path = new_file(folder + "/data", ".warc.zst")
        with writing(path) as out:
            archive = _Archive(path, out)
            for batch in chain([first], batches):
                for page_id, url, text, holder in zip(*(c.to_pylist() for c in batch.columns)):
                    refers_to = None if page_id is None or holder == page_id else holder
                    rows = archive.add(page_id, warc_record(page_id, url, text.encode(), refers_to, date))
                    if rows:
                        yield rows
            rows = archive.end_frame()
            if rows:
                yield rows
            archive.write_seek_table()

    (pages.join(holders, "digest", "left").select("page_id", "url", "html", "holder")
     .mapInArrow(run, _INDEX).write.parquet(folder + "/index"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records named by index rows; rows of one frame follow each other, so it is read once."""
    source = opened = frame = None
    at = (None, None)
    try:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                found = []
                for _, path, start, size, record, length in zip(*(c.to_pylist() for c in batch.slice(i, 512).columns)):
                    if path != at[0]:
                        if opened:
                            opened.__exit__(None, None, None)
                        opened = reading(path)
                        source = opened.__enter__()
                    if (path, start) != at:
                        source.seek(start)
                        frame = zstandard.decompress(source.read(size))
                        at = (path, start)
                    found.append(parse_record(frame[record:record + length]))
                yield pa.RecordBatch.from_pylist(found, schema=_RECORD)
    finally:
        if opened:
            opened.__exit__(None, None, None)


_RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """The records that ``write_archives`` wrote: ``page_id``, ``record_type`` (response or revisit),
    ``payload_digest`` (SHA-1 in base 32), ``payload_bytes``, ``refers_to`` (the page that holds a revisit's
    payload) and ``payload`` (null for a revisit). With ``ids`` (a ``page_id`` column), only those pages, and only
    their frames are read."""
    index = spark.read.schema(_INDEX).parquet(folder + "/index")
    if ids is not None:
        index = index.join(ids.select("page_id").distinct(), "page_id", "left_semi").select(*index.columns)
    # the index is tiny beside what it points to, so the number of tasks follows from the frames
    frames = index.select("file", "frame_start", "frame_bytes").distinct().agg(
        F.count("*").alias("n"), F.sum("frame_bytes").alias("bytes")).first()
    tasks = max(min(frames["n"], spark.sparkContext.defaultParallelism), (frames["bytes"] or 0) // TASK_BYTES, 1)
    return (index.repartition(tasks, "file", "frame_start").sortWithinPartitions("file", "frame_start", "record_start")
            .mapInArrow(_read, "page_id long, record_type string, payload_digest string, payload_bytes long, "
                               "refers_to long, payload binary"))
