"""Web archives as seekable Zstandard bundles.

Pages become WARC records. Records are grouped into frames, each a Zstandard frame of its
own, so a reader can start at any of them. A bundle ends with a seek table in a skippable
frame: compressed and plain size of every frame, then their number and the table's magic
number. The index maps record ids to (bundle, frame, offset inside the frame): one record
costs one small range read.

Records with equal payloads are stored once: the one with the largest page id is the
``response``, the others are ``revisit`` records with its digest and HTTP headers but no body.
Payloads smaller than ``min_revisit`` bytes are all responses.

Null pages count as empty. Rows that repeat a page id keep a record each; with equal payloads
they are both the response if theirs is the largest id, and share a record id. Rows without an id are archived and
read back with a null id, after all others in rank.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.words import utf8
from skytrack.session import new_work_dir, stored
from skytrack.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_LEVEL = 3

_INDEX = "record_id string, bundle string, frame int, offset long, length long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _clean(value: str) -> str:
    """Header values hold no line breaks."""
    return re.sub(r"[\r\n]+", " ", value)


def record_name(page_id, digest: str) -> str:
    """The record id of a page's payload, which revisits elsewhere can work out too."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}"


def warc_record(record_id: str, page_id, url: str, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP headers, which tell the payload's size."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Target-URI: {_clean(url)}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{record_name(refers_to, digest)}>", f"X-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """(WARC headers, HTTP headers, payload, where the next record starts)."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(head["Content-Length"])
    http, _, payload = data[end + 4:stop].partition(b"\r\n\r\n")
    return head, http, payload, stop + 4


class BundleWriter:
    """Writes records to a stream as independent frames with a seek table at the end."""

    def __init__(self, stream):
        self.stream, self.frames, self.records, self.held, self.written = stream, [], [], 0, 0
        self.compressor = zstandard.ZstdCompressor(level=_LEVEL)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset of the record. A frame ends with the record that fills it."""
        place = len(self.frames), self.held
        self.records.append(record)
        self.held += len(record)
        if self.held >= FRAME_BYTES:
            self._flush()
        return place

    def _flush(self) -> None:
        if self.records:
            frame = self.compressor.compress(b"".join(self.records))
            self.stream.write(frame)
            self.frames.append((len(frame), self.held))
            self.written += len(frame)
            self.records, self.held = [], 0

    def close(self) -> None:
        self._flush()
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.stream.close()


def seek_table(source) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, from the end of a bundle."""
    size = source.size()
    count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    entries = source.read_at(8 * count, size - 9 - 8 * count)
    out, at = [], 0
    for packed, _ in struct.iter_unpack("<II", entries):
        out.append((at, packed))
        at += packed
    return out


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme, as Spark resolves it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return str(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path))


def store_uri(folder: str) -> str:
    """A qualified folder under the scheme that its store has outside Hadoop."""
    scheme, _, path = folder.partition(":")
    if scheme == "dbfs":  # mounted on every machine
        return "file:///dbfs/" + path.lstrip("/")
    if scheme == "file":
        return "file:///" + path.lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{path}"


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(folder))


def _archive(folder: str):
    """Write each task's rows to bundles of its own; only finished tasks' bundles enter the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        writer, name = None, ""
        for batch in batches:
            rows = []
            ids, urls, refers = (batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
            for i, url, refer, payload in zip(ids, urls, refers, utf8(batch.column("html"))):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                digest = _digest(payload)
                record_id = record_name(i, digest)
                record = warc_record(record_id, i, url or "", payload, digest, refer)
                rows.append((record_id, name, *writer.add(record), len(record)))
                if writer.written >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    names=[c.split()[0] for c in _INDEX.split(", ")])
        if writer is not None:
            writer.close()
    return run


def write_archive(pages: DataFrame, folder: str, min_revisit: int = 0) -> DataFrame:
    """Archive rows ``page_id``, ``url``, ``html`` below an existing folder; returns the stored index."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    sums = rows.where(F.octet_length("html") >= min_revisit).select("page_id", F.unhex(F.sha1("html")).alias("digest"))
    # Digests are joined first, without the pages, so that a payload shared by many pages moves no text.
    latest = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (sums.join(latest, "digest").where("page_id is null or page_id < refers_to")
                .select(F.struct("page_id", "digest").alias("key"), "refers_to").distinct())
    keyed = rows.withColumn("key", F.struct("page_id", F.unhex(F.sha1("html")).alias("digest")))
    return stored(keyed.join(revisits, "key", "left").select("page_id", "url", "html", "refers_to")
                  .mapInArrow(_archive(_qualified(pages.sparkSession, folder)), _INDEX), "warc-index")


def _frames(folder: str, schema: str):
    """Rows of one bundle and frame: seek, unpack the frame once, read each record at its offset."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        opened, table, current, data, source = None, [], None, b"", None
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for bundle, frame, offset in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "offset"))):
                if bundle != opened:
                    source = store.open_input_file(f"{root}/{bundle}")
                    opened, table = bundle, seek_table(source)
                if (bundle, frame) != current:
                    start, size = table[frame]
                    data, current = unpack.decompress(source.read_at(size, start)), (bundle, frame)
                head, http, payload, _ = parse_record(data, offset)
                page, refer = head.get("X-Page-ID"), head.get("X-Refers-To-Page-ID")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if refer is None and (len(payload) != size or _digest(payload) != digest):
                    raise ValueError(f"damaged record {head['WARC-Record-ID']} in {bundle}")
                rows.append((head["WARC-Record-ID"][1:-1], page and int(page), size, digest, head["WARC-Type"],
                             refer and int(refer), refer and head["WARC-Refers-To"][1:-1], None if refer else payload.decode())[:len(names)])
            if rows:
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    return run


def read_archive(index: DataFrame, folder: str, with_html: bool = True) -> DataFrame:
    """The records of an index, or of a part of it, read from their bundles."""
    schema = ("record_id string, page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, refers_record string" + ", html string" * with_html)
    return (index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(_frames(_qualified(index.sparkSession, folder), schema), schema))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then describe every record as read back from the bundles."""
    folder = new_work_dir(spark, "warc")
    store, root = _filesystem(_qualified(spark, folder))
    store.create_dir(root)
    index = write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(index, folder, with_html=False).drop("record_id", "refers_record")
