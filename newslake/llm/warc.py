"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a bundle is a run of frames and ends
with a seek table in a skippable frame, as the Zstandard seekable format lays down, so any
Zstandard reader can unpack it whole. The record index maps each record identifier to its bundle,
frame and offset within the unpacked frame, so one record costs one read of one frame.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.session import new_work_dir

#: Unpacked bytes after which a frame is closed, and packed bytes after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Unpacked bytes of records that one task reads back.
READ_BYTES = 64 << 20
#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX_SCHEMA = "record_id long, bundle string, frame int, frame_start long, frame_length long, frame_offset long, record_length long"


def record_urn(record_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=record_id & ((1 << 64) - 1))}>"


def urn_record(urn: str) -> int:
    value = uuid.UUID(urn[10:-1]).int
    return value - (1 << 64) if value >> 63 else value


def build_record(record_id: int, url: str, date: str, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if revisit else http + payload
    clean = "".join(url.split()) if url else "urn:unknown"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_urn(record_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {clean}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {record_urn(refers_to)}")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(headers, payload, end) of the record at ``at``; the HTTP length is under ``Payload-Length``."""
    body = data.index(b"\r\n\r\n", at) + 4
    lines = data[at : body - 4].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    end = body + int(headers["Content-Length"])
    payload = data.index(b"\r\n\r\n", body, end) + 4
    http = data[body:payload].decode().split("\r\n")
    headers["Payload-Length"] = next(x.split(": ")[1] for x in http if x.startswith("Content-Length"))
    return headers, data[payload:end], end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists every frame's packed and unpacked length."""
    rows = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(rows) + len(footer)) + rows + footer


def read_seek_table(source) -> list[tuple[int, int, int]]:
    """(start, packed length, unpacked length) of each frame of an open bundle."""
    size = source.size() if hasattr(source, "size") else source.seek(0, io.SEEK_END)
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard bundle")
    source.seek(size - 9 - 8 * count)
    rows, start, out = source.read(8 * count), 0, []
    for packed, unpacked in struct.iter_unpack("<II", rows):
        out.append((start, packed, unpacked))
        start += packed
    return out


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class BundleWriter:
    """Writes records into bundles under a folder and returns where each one lies."""

    def __init__(self, folder: str) -> None:
        self.store, self.root = _open_folder(folder)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.out, self.frames, self.rows = None, [], []
        self._clear()

    def _clear(self) -> None:
        self.buffer, self.pending = bytearray(), []

    def add(self, record_id: int, record: bytes) -> None:
        self.pending.append((record_id, len(self.buffer), len(record)))
        self.buffer += record
        if len(self.buffer) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if not self.pending:
            return
        if self.out is None:
            # A task that is run again writes new bundles; only those named in the index are ever read.
            self.name, self.frames, self.start = f"bundle-{uuid.uuid4().hex}.warc.zst", [], 0
            self.out = self.store.open_output_stream(f"{self.root}/{self.name}", compression=None)
        packed = self.packer.compress(bytes(self.buffer))
        self.out.write(packed)
        place = (self.name, len(self.frames), self.start, len(packed))
        self.rows += [(i, *place, offset, length) for i, offset, length in self.pending]
        self.frames.append((len(packed), len(self.buffer)))
        self.start += len(packed)
        self._clear()
        if self.start >= BUNDLE_BYTES:
            self._close_bundle()

    def _close_bundle(self) -> None:
        if self.out is not None:
            self.out.write(seek_table(self.frames))
            self.out.close()
            self.out = None

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows

    def close(self) -> None:
        self._close_frame()
        self._close_bundle()


def _archive(folder: str, date: str):
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]

    def run(tables):
        writer = BundleWriter(folder)
        for table in tables:
            for row in table.itertuples(index=False):
                refers_to = int(row.refers_to) if row.refers_to else None
                payload = row.payload.encode() if refers_to is None else b""
                record = build_record(row.record_id, row.url, date, payload, row.payload_bytes, row.digest, refers_to)
                writer.add(row.record_id, record)
            yield pd.DataFrame(writer.take_rows(), columns=names)
        writer.close()
        yield pd.DataFrame(writer.take_rows(), columns=names)

    return run


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "2026-01-01T00:00:00Z"
) -> DataFrame:
    """Write every page as a WARC record into bundles under ``folder``; returns the record index.

    Of records with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id
    holds the payload and the others are revisit records that refer to it. A null payload is empty,
    a null URL is written as ``urn:unknown``, and rows with a null id are left out. ``folder`` must
    be one that all executors share. The index lies in ``folder``/index as Parquet.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    records = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("record_id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(F.encode(payload, "UTF-8")).alias("digest"),
    )
    holders = (
        records.where(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("record_id").alias("holder"), F.min("record_id").alias("least"))
        .where("least < holder")
        .drop("least")
    )
    planned = records.join(holders, "digest", "left").withColumn(
        "refers_to", F.when(F.col("record_id") < F.col("holder"), F.col("holder").cast("string"))
    )
    lean = planned.select(
        "record_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "payload_bytes", "digest", "refers_to"
    )
    spark = pages.sparkSession
    _open_folder(folder)[0].create_dir(_open_folder(folder)[1], recursive=True)
    lean.mapInPandas(_archive(folder, date), INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names: (record_id, url, record_type, refers_to, payload_bytes, payload_digest, payload).

    Each frame is fetched once by its place in the bundle. A payload that doesn't match its digest
    raises an error. The payload of a revisit record is null: it lies in the record it refers to.
    """
    # The index is small, but each of its rows stands for a record to read, so tasks are counted by the records' size.
    size = index.agg(F.sum("record_length")).first()[0] or 0
    spread = index.repartition(size // READ_BYTES + 1, "bundle", "frame")
    frames = spread.groupBy("bundle", "frame", "frame_start", "frame_length").agg(
        F.collect_list(F.struct("record_id", "frame_offset")).alias("wanted")
    )

    def run(tables):
        store, root = _open_folder(folder)
        unpack = zstandard.ZstdDecompressor()
        for table in tables:
            for row in table.itertuples(index=False):
                with store.open_input_file(f"{root}/{row.bundle}") as source:
                    data = unpack.decompress(source.read_at(row.frame_length, row.frame_start))
                found = []
                for item in row.wanted:
                    headers, payload, _ = parse_record(data, item["frame_offset"])
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if urn_record(headers["WARC-Record-ID"]) != item["record_id"] or (
                        kind == "response" and hashlib.sha1(payload).hexdigest() != digest
                    ):
                        raise ValueError(f"record {item['record_id']} in {row.bundle} is damaged")
                    refers_to = urn_record(headers["WARC-Refers-To"]) if kind == "revisit" else None
                    size = int(headers["Payload-Length"])
                    text = payload.decode() if kind == "response" else None
                    found.append((item["record_id"], headers["WARC-Target-URI"], kind, refers_to, size, digest, text))
                columns = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
                yield pd.DataFrame(found, columns=columns).assign(refers_to=pd.array([f[3] for f in found], "Int64"))

    schema = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
    return frames.mapInPandas(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    out = new_work_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out)
    records = read_records(index, out)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
