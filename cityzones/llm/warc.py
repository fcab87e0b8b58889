"""WARC archives in Zstandard: write pages as records, and read archives back.

An archive starts with a skippable frame that holds the compression dictionary. One frame per
record follows. A page is a ``response`` record, its payload the page as UTF-8. Of pages with
equal payloads only the one with the smallest id is; the others are ``revisit`` records that
name it and keep the HTTP header, with the payload's length, but no payload.

Archives are rows of ``path`` and ``content``, as Spark's ``binaryFile`` source gives files. So
the reader takes ``spark.read.format("binaryFile").load("/crawl/*.warc.zst")`` as well as the
writer's rows. A null page is an empty payload; a null URL becomes the record's own name.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import tables

DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_BYTES = 8_000_000
DICTIONARY_BYTES = 32_768
SAMPLED_BYTES = 2_000_000
URL_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, response_id: int, date: str) -> bytes:
    """One WARC record; a revisit where ``response_id`` is another page's."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"urn:page:{page_id}"
    revisit = response_id != page_id
    block = head if revisit else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Target-URI: {quote(url, safe=URL_CHARACTERS) if url else name}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{response_id}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def dictionary_for(records: list[bytes]) -> bytes:
    """A dictionary trained on the first records, or simply their text when they are too few."""
    sample, size = [], 0
    for one in records:
        sample.append(one[:20_000])
        size += len(sample[-1])
        if size > SAMPLED_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[:DICTIONARY_BYTES]


def archive(records: list[bytes], dictionary: bytes) -> bytes:
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary + b"".join(map(compressor.compress, records))


def frames(content: bytes) -> Iterator[bytes]:
    """The records of an archive, each decoded from a frame of its own."""
    view, at, dictionary = memoryview(content), 0, None
    if len(view) >= 8:
        magic, size = struct.unpack_from("<II", view)
        if magic == DICTIONARY_FRAME:
            if 8 + size > len(view):
                raise ValueError("the archive ends inside its dictionary")
            data = bytes(view[8:8 + size])
            if data[:4] == b"\x28\xb5\x2f\xfd":
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            dictionary, at = zstandard.ZstdCompressionDict(data), 8 + size
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(view):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            part = view[at:at + 32_768]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(data: bytes) -> dict:
    """The fields of a record, once its header, lengths and digest are found right."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _fields(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: its length is not Content-Length")
    block, payload, length = rest[:size], None, size
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(_fields(http.split(b"\r\n")[1:]).get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields["warc-type"] == "revisit":
        payload = None
    elif payload is not None and (length != len(payload) or digest not in (None, digest_of(payload))):
        raise ValueError(f"{fields['warc-record-id']}: its payload does not match its length or digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": length, "payload": payload}


def _write(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, size, dictionary = TaskContext.get().partitionId(), 0, [], 0, b""

        def closed() -> pa.RecordBatch:
            return pa.record_batch({"path": [f"pages-{task:05}-{number:05}.warc.zst"],
                                    "content": pa.array([archive(held, dictionary)], pa.binary())})
        for batch in batches:
            for page_id, url, html, first in zip(*(batch[c] for c in ("page_id", "url", "html", "response_id"))):
                held.append(record(page_id.as_py(), url.as_py(), html.as_py().encode(), first.as_py(), date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    dictionary = dictionary or dictionary_for(held)
                    yield closed()
                    number, held, size = number + 1, [], 0
        if held:
            dictionary = dictionary or dictionary_for(held)
            yield closed()
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def table(rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch({n: pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names})
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for data in frames(content.as_py()):
                rows.append(parse(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield table(rows)
                    rows, size = [], 0
            yield table(rows)


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archives (path, content) with one record per page. Payloads of ``least_bytes`` or more
    are stored once."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = tables.stored(pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                          .agg(F.min("page_id").alias("response_id")), "responses")
    marked = pages.join(first, "digest", "left").select(
        "page_id", "url", "html", F.coalesce("response_id", "page_id").alias("response_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return marked.mapInArrow(_write(date), "path string, content binary")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archives given as rows with a ``content``. A record or archive that is cut
    short or contradicts its header stops the read with an error."""
    return files.select("content").mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``pages`` as found again in archives written from the table."""
    archives = tables.stored(write_archives(tables.read_table(spark, data_dir, "pages")), "archives")
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archives(archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
