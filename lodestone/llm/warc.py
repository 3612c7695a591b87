"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

Every task writes one bundle. Its records are grouped into frames that decompress
on their own, and a seek table at the end of the file gives each frame's size. The
index maps a record to its bundle, frame and offset in the frame, so one record is
read by decompressing one frame. Any Zstandard tool can unpack a bundle whole.
Repeated payloads are stored once: the other records revisit it.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, work_dir
from lodestone.llm.batches import slices

FRAME_BYTES = 1 << 20
#: Bytes of records that one task reads back.
READ_BYTES = 16 << 20
#: Magic numbers of the seekable format: the skippable frame that holds the table, and the table's footer.
TABLE_FRAME, TABLE_FOOTER = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = (
    "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def format_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', uri)}"] if uri else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The fields of ``RECORD_SCHEMA`` of each record in a decompressed frame.

    A response's payload is checked against its digest; a revisit's size and digest are those it declares.
    """
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:body].decode().split("\r\n")[1:] if line)
        end = body + int(fields["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        size = int(re.search(rb"Content-Length: (\d+)", data[body:start])[1])
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        payload = data[start:end] if kind == "response" else None
        if payload is not None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"record {fields['WARC-Record-ID']}: the payload does not match its digest")
        name, source = (re.sub(r"^<urn:page:|>$", "", fields[f]) if f in fields else None for f in ("WARC-Record-ID", "WARC-Refers-To"))
        yield name, fields.get("WARC-Target-URI"), kind, source, size, digest, payload
        at = end + 4


class BundleWriter:
    """One seekable bundle, written front to back."""

    def __init__(self, folder: str, name: str):
        import zstandard

        self.path = f"{folder}/{name}"
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        self._file = files.open_output_stream(f"{base}/{name}", compression=None)
        self._packer = zstandard.ZstdCompressor(level=3)
        self._frame, self._size, self._sizes = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset there."""
        if self._size and self._size + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self._sizes), self._size
        self._frame.append(record)
        self._size += len(record)
        return place

    def _flush(self) -> None:
        packed = self._packer.compress(b"".join(self._frame))
        self._file.write(packed)
        self._sizes.append((len(packed), self._size))
        self._frame, self._size = [], 0

    def close(self) -> None:
        if self._size:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self._sizes) + struct.pack("<IBI", len(self._sizes), 0, TABLE_FOOTER)
        self._file.write(struct.pack("<II", TABLE_FRAME, len(table)) + table)
        self._file.close()


class BundleReader:
    """Random access to the frames of a bundle through its seek table."""

    def __init__(self, path: str):
        files, base = FileSystem.from_uri(path)
        self._file = files.open_input_file(base)
        end = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != TABLE_FOOTER:
            raise ValueError(f"{path} has no seek table")
        table = self._file.read_at(8 * count, end - 9 - 8 * count)
        self._places, at = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self._places.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        import zstandard

        at, packed, size = self._places[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=size)


def write_bundles(pages: DataFrame, folder: str, shared_from: int = 1000, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every row of ``pages`` under ``folder`` and return the saved index.

    Of records with equal payloads of at least ``shared_from`` bytes, the one with the
    largest id holds the payload. A null page is an empty payload, a null address is left
    out, repeated rows are archived each, other columns are ignored. ``folder`` must be
    new and shared by all executors. A task that runs again writes a bundle of its own,
    and the index names only bundles of tasks that completed.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    hashed = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    shared = hashed.where(F.col("size") >= shared_from).groupBy("digest", "size").agg(
        F.max("id").alias("holder"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1").drop("_n")
    placed = hashed.join(shared, ["digest", "size"], "left").select(
        F.col("id").cast("string").alias("id"), "uri", "payload", "digest",
        F.when(F.col("holder") != F.col("id"), F.col("holder").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []
        for part in slices(batches, 128):
            bundle = bundle or BundleWriter(folder, f"{uuid.uuid4().hex}.warc.zst")
            for name, uri, body, digest, refers_to in zip(*(c.to_pylist() for c in part.columns), strict=True):
                record = format_record(name or "", uri, body, digest, refers_to)
                rows.append((name, bundle.path, *bundle.add(record), len(record)))
        if bundle:
            bundle.close()
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            names = ["record_id", "bundle", "frame", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    placed.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the frames that ``index`` names, with the columns of ``RECORD_SCHEMA``.

    The frames are dealt to as many tasks as their bytes call for. An empty index gives no rows.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        path, bundle = None, None
        for part in slices(batches):
            for where, frame in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                if where != path:
                    path, bundle = where, BundleReader(where)
                columns = zip(*parse_records(bundle.frame(frame)), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    # the list of frames is so short that Spark would give it to one task
    tasks = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // READ_BYTES + 1
    frames = index.select("bundle", "frame").distinct().repartition(tasks, "bundle", "frame")
    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page archived in seekable bundles and read back from them."""
    index = write_bundles(read_table(spark, data_dir, "pages"), work_dir(spark, "web archive"))
    return read_bundles(index).select(
        F.nullif("record_id", F.lit("")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
