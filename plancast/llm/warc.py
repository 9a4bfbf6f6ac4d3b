"""Web archives in WARC format, compressed record by record with a dictionary of their own.

Each task writes its pages into one archive. It trains a Zstandard dictionary on the first
records, puts it into a skippable frame at the start of the file and compresses every
record into a frame of its own, so that a record can be read alone and small records
still compress well. Equal payloads are stored once: the page with the smallest id is a
``response``, the others are ``revisit`` records that refer to it.

Files go through Spark's own writer, so that a lost executor leaves no half archive and any
file system that Spark knows will do. The writer ends each row with a separator; an empty
skippable frame serves as one, which readers pass over.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.blocks import with_found
from plancast.session import stored

DICTIONARY_FRAME = 0x184D2A5D  # the magic number that names a dictionary
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SMALLEST_SHARED = 100
READ_BYTES = 16 << 10
ARCHIVE_BYTES = 512 << 20
SMALL_ARCHIVE = 16 << 20
PAGE = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                  "refers_to long, payload binary")


def header(first: str, fields: dict[str, object]) -> bytes:
    """A header block; line breaks inside a value would end it, so they become spaces."""
    lines = [first, *(f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    block = header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    again = refers_to is not None
    return header("WARC/1.1", {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{PAGE}{refers_to}>" if again else None, "WARC-Profile": PROFILE if again else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block) + (0 if again else len(payload)),
    }) + block + (b"" if again else payload) + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> bytes:
    """A dictionary for ``records``; too few or too uniform ones give none."""
    try:
        return zstandard.train_dictionary(size, records, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def compressed(records: Iterator[bytes], sample_bytes: int, dictionary_bytes: int) -> Iterator[bytes]:
    """The frames of an archive: the dictionary, then one for each record."""
    sample: list[bytes] = []
    held = 0
    for r in records:
        sample.append(r)
        held += len(r)
        if held >= sample_bytes:
            break
    if not sample:
        return
    dictionary = _dictionary(sample, dictionary_bytes)
    yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
    for r in sample:
        yield press.compress(r)
    for r in records:
        yield press.compress(r)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", sample_bytes: int = 4 << 20,
                   dictionary_bytes: int = 64 << 10, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) below ``path``, which must not exist.

    A null html is an empty payload. Payloads under ``SMALLEST_SHARED`` bytes are always stored. Rows that repeat
    the smallest id of a payload are responses too. Pages are dealt out to archives of about ``archive_bytes`` of
    payload, so that each can be read by one task; small tables get an archive for each core instead.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.length("payload") >= SMALLEST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").withColumnRenamed("digest", "sought_digest"))
    total = rows.agg(F.sum(F.length("payload"))).first()[0] or 0
    archives = max(total // archive_bytes + 1, min(pages.sparkSession.sparkContext.defaultParallelism, total // SMALL_ARCHIVE + 1))
    sought = F.when(F.length("payload") >= SMALLEST_SHARED, F.col("digest"))
    rows = with_found(rows.withColumn("sought_digest", sought), stored(shared), "sought_digest", parts=archives).select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*(x.as_py() for x in row), date) for b in batches for row in zip(*b.columns, strict=True))
        for frame in compressed(records, sample_bytes, dictionary_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    (rows.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME.decode("latin-1")).text(path))


def frames(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, decompressed one by one."""
    view, at = memoryview(archive), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic in SKIPPABLE:
            end = at + 8 + int.from_bytes(view[at + 4:at + 8], "little")
            if magic == DICTIONARY_FRAME and end > at + 8:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:end])))
            at = end
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof and at < len(view):
            parts.append(frame.decompress(view[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(view))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """The fields of one record in the order of ``RECORDS_SCHEMA``."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(PAGE)
        return int(number) if number else None

    kind = fields["WARC-Type"]
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": int(length),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "record_type": kind,
            "refers_to": page("WARC-Refers-To"), "payload": body if kind == "response" else None}


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """One row for each record of the archives below ``path``; a revisit has no payload of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload", pa.binary())])
        rows, held = [], 0
        for content in (x for b in batches for x in b.column(0)):
            for data in frames(content.as_buffer()):
                rows.append(parse(data))
                held += len(data)
                if held >= batch_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORDS_SCHEMA)
