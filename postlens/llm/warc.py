"""WARC archives whose records are compressed with a shared dictionary.

An archive is a ``.warc.zst`` file: a skippable frame with a Zstandard
dictionary, then one frame per record, compressed with that dictionary.  Any
record can be read by itself once the dictionary is known, and similar small
pages compress well although each stands alone.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize, new_file, one_task_each, open_file, sample_by_key
from postlens.session import run_dir

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
PAGE_URN = "urn:x-page:"
HEADER_END = b"\r\n\r\n"
RECORDS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")


def train_dictionary(pages: DataFrame, key: str, payload: str, records: int, record_bytes: int, size: int) -> bytes:
    """A dictionary of at most ``size`` bytes, learned from the whole payloads
    of up to ``record_bytes`` each among about ``records`` pages, picked by a
    hash of the key.  Empty if they are too few to learn from."""
    sample = (sample_by_key(pages, key, records).where(F.octet_length(payload).between(1, record_bytes))
              .select(payload))
    samples = [record_head(None, None, 0, "response", None, None) + r[0].encode() for r in sample.collect()]
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_head(page_id, url, payload_bytes: int, kind: str, refers_to, digest, date: str = "") -> bytes:
    """Headers of a record and of the stored response.  A revisit keeps the
    response's headers only, which state the length of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%-._~' + chr(39))}")
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = len(http) + (payload_bytes if kind == "response" else 0)
    lines += [f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {body}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url",
                   html: str = "html", smallest_revisit: int = 0, dictionary_records: int = 1000,
                   dictionary_record_bytes: int = 65536, dictionary_bytes: int = 112_640) -> DataFrame:
    """Write one record per page into archives under ``folder``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the
    one with the smallest key is stored as a response and the others as
    revisits that refer to it.  A null payload is an empty one; a page with a
    null key is always a response.  Returns the archives written: ``file``
    and ``records``.  ``date`` is the capture time to record.

    Only digests are grouped, so a payload may have any number of copies; the
    payloads themselves move once, by page, to the task that writes them.
    """
    pages = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    shared = digests.where((F.col("size") >= smallest_revisit) & F.col("page_id").isNotNull())
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = materialize(
        shared.join(first.where("copies > 1"), "digest").where("page_id > refers_to")
        .select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = (pages.withColumn("digest", F.sha1("payload"))
            .join(revisits, ["page_id", "digest"], "left")
            .select("page_id", "url", "payload", "refers_to"))
    dictionary = train_dictionary(pages, "page_id", "payload", dictionary_records, dictionary_record_bytes,
                                  dictionary_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared_dict, write_checksum=True)
        name, out, records = None, None, 0
        for batch in batches:
            for page_id, address, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, out = new_file(folder, ".warc.zst")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                body = payload.encode()
                kind = "response" if refers_to is None else "revisit"
                head = record_head(page_id, address, len(body), kind, refers_to, digest_of(body), date)
                out.write(compressor.compress(head + (body if kind == "response" else b"") + HEADER_END))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([records], pa.int64())})

    return materialize(rows.mapInArrow(write, "file string, records long"), "archives")


def read_records(data: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an archive, one at a time."""
    magic, size = struct.unpack("<II", (head := data.read(8)).ljust(8, b"\0"))
    if magic == DICTIONARY_FRAME:
        decompressor, rest = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data.read(size))), b""
    else:
        decompressor, rest = zstandard.ZstdDecompressor(), head
    while rest or (rest := data.read(1 << 20)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            if not (rest := data.read(1 << 20)):
                raise ValueError("the archive ends within a record")
        rest = frame.unused_data
        head, _, block = b"".join(parts)[:-len(HEADER_END)].partition(HEADER_END)
        http, _, payload = block.partition(HEADER_END)
        lines = (head + b"\r\n" + http.replace(b"Content-Length", b"Payload-Length")).decode().split("\r\n")
        yield dict(line.split(": ", 1) for line in lines if ": " in line), payload


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the records of the files named in ``archives``.

    Returns ``page_id``, ``url`` (percent-encoded), ``record_type``,
    ``refers_to``, and of the full payload ``payload_bytes`` and
    ``payload_digest``; ``payload`` itself is null for revisits.  A response
    whose payload doesn't match its stored digest raises an error.
    """
    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(PAGE_URN)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_file(folder, name) as data:
                    for head, payload in read_records(data):
                        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and digest_of(payload) != digest:
                            raise ValueError(f"damaged record {head['WARC-Record-ID']} in {name}")
                        rows.append((number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), kind,
                                     number(head.get("WARC-Refers-To")), int(head["Payload-Length"]), digest,
                                     payload if kind == "response" else None))
                        held += len(payload)
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return one_task_each(archives.select("file")).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, date: str, **options) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read them back."""
    folder = run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, date, **options), folder)
