"""Keep web pages as WARC records in seekable Zstandard bundles.

A bundle is a WARC file compressed as independent Zstandard frames of many
records each. Its last frame is the seek table of the seekable format: the
compressed and uncompressed size of every frame, in a frame that decoders skip.
An index row maps each record to its frame and its place within the frame, so
one record is read by decompressing one frame.

Equal payloads are stored once. The page with the smallest id holds the
payload in a response record; the others are revisit records that refer to it.
Both keep the HTTP headers, and with them the payload's length.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.shared_files import new_file, new_shared_dir, open_folder
from arenaflow.llm.words import slices
from arenaflow.session import materialize, shuffle_partitions

#: Uncompressed bytes after which a new frame, or a new bundle, begins.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
_SKIPPED, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PAGE = "urn:page:"
_INDEX = "page_id {0}, bundle string, frame int, at int, length int"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit of the page ``refers_to`` where that is given."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_PAGE}{page}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """``(WARC fields, HTTP fields, payload)`` of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    read = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    fields = read(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, read(http), payload


class _Bundle:
    """A bundle while it is written."""

    def __init__(self, folder: str):
        self.address, system, path = new_file(folder, ".warc.zst")
        self.sink = system.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frame, self.sizes, self.written = bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """The record's frame, its place there and its length."""
        place = len(self.sizes), len(self.frame), len(record)
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.sink.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(self.frame)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPED, len(table)) + table)
        self.sink.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, address: str):
        system, path = open_folder(address)
        self.file = system.open_input_file(path)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{address} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, plain in sizes:
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def write_bundles(pages: DataFrame, folder: str | None = None, date: str | None = None) -> DataFrame:
    """Store ``pages`` (``page_id, url, html``) and return the index: ``page_id, bundle, frame, at, length``.

    One record per row. A NULL ``html`` is an empty payload, a NULL ``url``
    becomes ``about:blank``. Rows that share the smallest id of a payload are
    all responses. ``date`` is the WARC date of all records, now by default.
    Bundles go to a new folder on shared storage unless ``folder`` names one.
    """
    folder = folder or new_shared_dir(pages.sparkSession, "warc")
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    kind = dict(pages.dtypes)["page_id"]
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeats = rows.groupBy("digest").agg(F.min("page_id").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    referred = F.when(~F.col("page_id").eqNullSafe(F.col("head")), F.col("head")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for part in slices(batches, "html"):
            bundle = bundle or _Bundle(folder)
            places = [
                bundle.add(warc_record(page, url, html.encode(), refers_to, date))
                for page, url, html, refers_to in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))
            ]
            yield pa.record_batch([
                part.column("page_id"), pa.array([bundle.address] * len(places)), *(pa.array(c, pa.int32()) for c in zip(*places))
            ], names=["page_id", "bundle", "frame", "at", "length"])
            if bundle.written >= BUNDLE_BYTES:
                bundle.close()
                bundle = None
        if bundle:
            bundle.close()

    stored = rows.join(repeats, "digest", "left").select("page_id", "url", "html", referred)
    return materialize(stored.mapInArrow(write, _INDEX.format(kind)))


def read_bundles(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Records are read frame by frame. A response's length and digest are taken
    from its payload, those of a revisit from its headers.
    """
    kind = dict(index.dtypes)["page_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = number = reader = frame = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != address:
                    address, number = row["bundle"], None
                    reader = BundleReader(address)
                if row["frame"] != number:
                    number = row["frame"]
                    frame = reader.frame(number)
                fields, http, payload = parse_record(frame[row["at"]:row["at"] + row["length"]])
                whole = fields["WARC-Type"] == "response"
                rows.append((
                    len(payload) if whole else int(http["Content-Length"]),
                    payload_digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    fields["WARC-Type"], fields.get("WARC-Refers-To", "").removeprefix(f"<{_PAGE}").removesuffix(">") or None,
                ))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([
                batch.column("page_id"), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])
            ], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # The index is small beside what it points to, so its partitions must not be merged by size.
    in_order = index.repartition(shuffle_partitions(index.sparkSession), "bundle", "frame").sortWithinPartitions("bundle", "frame", "at")
    found = in_order.mapInArrow(read, f"page_id {kind}, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
    return found.withColumn("refers_to", F.col("refers_to").cast(kind))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in bundles and return what the bundles hold."""
    return read_bundles(write_bundles(spark.read.parquet(f"{data_dir}/pages.parquet")))
