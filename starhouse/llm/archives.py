"""Web archives in seekable Zstandard bundles.

Pages become WARC 1.1 records. A bundle holds independent compressed frames of about
``FRAME_BYTES`` of records each, followed by a seek table in the public seekable format (a
skippable frame), so any tool that reads Zstandard reads a bundle, and one record needs
only its own frame. The index maps each record to its bundle, frame and place in that frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.arrays import chunks
from starhouse.llm.storage import stored
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import work_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
LEAST_SHARED = 100  # payloads of fewer bytes are stored each time
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and footer

INDEX = "record_id string, page_id long, bundle string, frame int, offset long, length long"
RECORDS = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder's address, and its path there."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no payload but names the record that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if refers_to is None else b"")
    address = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[5:5] = [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(frame: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record of an uncompressed frame: offset, header fields, payload."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        lines = frame[at:end].decode().split("\r\n")
        fields = dict(x.split(": ", 1) if ": " in x else (x.rstrip(":"), "") for x in lines[1:])
        body = end + 4
        after = body + int(fields["Content-Length"])
        yield at, fields, frame[frame.index(b"\r\n\r\n", body) + 4:after]
        at = after + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of ``(compressed, uncompressed)`` sizes."""
    entries = b"".join(struct.pack("<II", *x) for x in frames)
    return (
        struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    )


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """``(position, compressed, uncompressed)`` of each frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    found, at = [], 0
    for compressed, plain in struct.iter_unpack("<II", file.read(8 * count)):
        found.append((at, compressed, plain))
        at += compressed
    return found


class _Bundle:
    """A bundle being written under a name of its own, so that a repeated task never
    touches the files of an earlier attempt."""

    def __init__(self, folder: str) -> None:
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        system, path = filesystem(folder)
        system.create_dir(path, recursive=True)
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.packer = zstandard.ZstdCompressor(level=3)
        self.plain = bytearray()

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; its frame and its offset there."""
        place = len(self.frames), len(self.plain)
        self.plain += data
        if len(self.plain) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.plain:
            packed = self.packer.compress(bytes(self.plain))
            self.file.write(packed)
            self.frames.append((len(packed), len(self.plain)))
            self.plain = bytearray()

    def close(self) -> None:
        self.end_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in chunks(batches, "html"):
            index = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                page_id, url, html, digest, refers_to = row
                bundle = bundle or _Bundle(folder)
                data = record(page_id, url, html.encode(), digest, refers_to)
                frame, offset = bundle.add(data)
                index.append((f"urn:page:{'' if page_id is None else page_id}", page_id, bundle.name, frame, offset, len(data)))
                if sum(x for x, _ in bundle.frames) >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if index:
                names = ("record_id", "page_id", "bundle", "frame", "offset", "length")
                types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*index, strict=True), types, strict=True)], names=list(names))
        if bundle:
            bundle.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as bundles in ``folder``, a place that every
    executor reaches, and return the stored index of records.

    Of pages with equal payloads of 100 bytes or more, the smallest ``page_id`` keeps the
    payload and the others refer to it. A null ``html`` is an empty payload; pages without
    ``page_id`` are written with an empty identifier and can only refer to others. Files of
    failed attempts stay unnamed in the index.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    shared = (
        rows.filter(F.octet_length("html") >= LEAST_SHARED)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    )
    marked = rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    )
    index = marked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(_write(folder), INDEX)
    return stored(index, "archives")


def _number(address: str) -> int | None:
    digits = address.strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = filesystem(folder)
        unpacker = zstandard.ZstdDecompressor()
        for name in (x for batch in batches for x in batch.column("bundle").to_pylist()):
            with system.open_input_file(f"{path}/{name}") as file:
                for at, compressed, plain in read_seek_table(file):
                    file.seek(at)
                    out = []
                    for _, head, payload in records(unpacker.decompress(file.read(compressed), plain)):
                        whole = head["WARC-Type"] == "response"
                        digest = hashlib.sha256(payload).hexdigest() if whole else head["WARC-Payload-Digest"][7:]
                        if digest != head["WARC-Payload-Digest"][7:]:
                            raise ValueError(f"{name}: {head['WARC-Record-ID']} does not match its digest")
                        out.append((
                            head["WARC-Record-ID"].strip("<>"), _number(head["WARC-Record-ID"]),
                            head["WARC-Target-URI"], head["WARC-Type"],
                            None if whole else _number(head["WARC-Refers-To"]),
                            len(payload) if whole else int(head["WARC-Payload-Length"]), digest,
                            payload if whole else None,
                        ))
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    return run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the bundles that ``index`` names, one frame in memory at a time.
    Payloads are checked against their digests; revisits carry none."""
    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count()), "bundle").mapInArrow(_read(folder), RECORDS)


def read_record(folder: str, bundle: str, frame: int, offset: int, length: int) -> bytes:
    """One record as text, by its place in the index; only its frame is read."""
    system, path = filesystem(folder)
    with system.open_input_file(f"{path}/{bundle}") as file:
        at, compressed, plain = read_seek_table(file)[frame]
        file.seek(at)
        return zstandard.ZstdDecompressor().decompress(file.read(compressed), plain)[offset:offset + length]


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page, then read the archives back: what each record holds."""
    place = work_folder(spark, "archive_bundles")
    index = write_archives(read_raw(spark, folder, "pages"), place)
    return read_archives(index, place).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
