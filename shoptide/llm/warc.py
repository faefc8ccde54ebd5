"""WARC archives compressed record by record with a dictionary of their own.

An archive (``.warc.zst``) starts with a skippable Zstandard frame that holds a
dictionary built from the archive's first records; every record is a frame of
its own, so it can be read alone. Pages whose payload was archived before are
revisit records that refer to the first one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.staging import new_folder, open_store, staged
from shoptide.llm.tables import read_table
from shoptide.llm.textblocks import column

#: Payloads under this size are always archived in full.
REVISIT_MIN_BYTES = 0
WARC_DATE = "1970-01-01T00:00:00Z"
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 65_536
#: Bytes of first records that a dictionary is built from; its trainer looks at 128 KiB of a record.
SAMPLE_BYTES = 4_000_000
RECORD_SAMPLE = 131_072
LEVEL = 6
READ_BYTES = 1 << 18


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = WARC_DATE) -> bytes:
    """One WARC record: a full HTTP response, or a revisit with only its headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from some records; None where they are too few or too small for one."""
    samples = [r[:RECORD_SAMPLE] for r in records]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 10)), samples)
    except zstandard.ZstdError:
        return None


def write_archive(file: BinaryIO, records: Iterator[bytes]) -> int:
    """Write records; the first ones wait until the dictionary is built from them. Returns the number of records."""
    first, size, count = [], 0, 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    built = build_dictionary(first)
    if built is not None:
        file.write(struct.pack("<II", DICTIONARY_FRAME, len(built.as_bytes())) + built.as_bytes())
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=built, write_checksum=True)
    for part in (first, records):
        for item in part:
            file.write(packer.compress(item))
            count += 1
    return count


def read_archive(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, one record in memory at a time."""
    waiting, built = file.read(8), None
    if len(waiting) == 8 and struct.unpack("<I", waiting[:4])[0] == DICTIONARY_FRAME:
        built = zstandard.ZstdCompressionDict(file.read(struct.unpack("<I", waiting[4:])[0]))
        waiting = b""
    reader = zstandard.ZstdDecompressor(dict_data=built)
    while waiting or (waiting := file.read(READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        parts.append(frame.decompress(waiting))
        while not frame.eof:
            if not (more := file.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(more))
        waiting = frame.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def with_first_copy(pages: DataFrame, min_bytes: int = REVISIT_MIN_BYTES) -> DataFrame:
    """``page_id, url, html, refers_to``: the smallest page id with an equal payload, null for that page itself.

    Payloads are compared by SHA-1, as the archives do. Only digests found more
    than once are kept for the join, so a page without copies matches nothing.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    digest = F.unhex(F.sha1(F.col("html").cast("binary")))
    seen = pages.where(F.octet_length("html") >= min_bytes).groupBy(digest.alias("digest"))
    firsts = staged(seen.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-copies")
    joined = pages.join(firsts, digest == firsts["digest"], "left")
    return joined.select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition; returns ``name, records`` of the valid ones.

    Attempts write under names of their own, and only committed rows count, so
    a lost task leaves no doubled records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                columns = [column(batch, c) for c in ("page_id", "url", "html", "refers_to")]
                for page_id, url, html, refers_to in zip(*columns):
                    yield record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py())

        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        store, path = open_store(folder)
        with store.open_output_stream(f"{path}/{name}") as file:
            count = write_archive(file, records())
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], names=["name", "records"])

    return staged(pages.mapInArrow(run, "name string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives back: ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per record."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def page_of(uri: str | None) -> int | None:
        digits = (uri or "")[len("<urn:page:") : -1]
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for name in column(batch, "name").to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}") as file:
                    for fields, block in read_archive(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.decode().rpartition("Content-Length: ")[2])
                        full = fields["WARC-Type"] == "response"
                        digest = payload_digest(payload) if full else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((page_of(fields["WARC-Record-ID"]), len(payload) if full else size, digest, fields["WARC-Type"], page_of(fields.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    return archives.where("records > 0").repartition(max(1, archives.count()), "name").select("name").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and return what reading the archives gives, one row per page.

    A null page is an empty payload. Rows that repeat the first page's id and
    payload are responses like it.
    """
    folder = new_folder(spark, "warc")
    return read_archives(write_archives(with_first_copy(read_table(spark, base_dir, "pages")), folder), folder)
