"""Token-id files that give out single documents.

A file is a sequence of independent Zstandard frames in the seekable format:

- one frame per document with its ids as little-endian unsigned 32-bit integers,
- a frame with the documents' keys (an Arrow stream),
- a skippable frame with the seek table: sizes and checksum of every frame.

A reader takes the seek table from the end of the file and then fetches and
decompresses only the frames of the documents it wants.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import materialize, new_file, one_task_each, open_file
from postlens.llm.tokens import text_encoder
from postlens.session import run_dir

SEEK_TABLE_FRAME = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
#: Every entry of the seek table carries a checksum.
HAS_CHECKSUMS = 1 << 7
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class TokenFileWriter:
    """Appends documents to an open file; ``close`` adds keys and seek table."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.entries, self.keys = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.out.write(packed)

    def append(self, key, ids: bytes) -> None:
        self.keys.append(key)
        self.frame(ids)

    def close(self, key_type: pa.DataType) -> None:
        stream, keys = pa.BufferOutputStream(), pa.record_batch([pa.array(self.keys, key_type)], ["key"])
        with pa.ipc.new_stream(stream, keys.schema) as writer:
            writer.write_batch(keys)
        self.frame(stream.getvalue().to_pybytes())
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS,
                                                                      SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_FRAME, len(table)) + table)
        self.out.close()


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, data: pa.NativeFile):
        self.data, end = data, data.size()
        data.seek(end - 9)
        frames, flags, magic = struct.unpack("<IBI", data.read(9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file")
        data.seek(end - 9 - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(data.read(frames * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()
        with pa.ipc.open_stream(self.frame(frames - 1)) as stream:
            self.keys = stream.read_all().column("key").combine_chunks()

    def frame(self, number: int) -> bytes:
        size = int(self.entries["size"][number])
        self.data.seek(int(self.starts[number]))
        data = self.decompressor.decompress(self.data.read(int(self.entries["compressed"][number])), size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return data

    def __len__(self) -> int:
        return len(self.entries) - 1

    def document(self, key) -> np.ndarray:
        """Ids of the first document with ``key``; KeyError if there is none."""
        at = self.keys.index(key).as_py()
        if at < 0:
            raise KeyError(key)
        return np.frombuffer(self.frame(at), "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all documents in ascending order of ``key``.

    Each task writes one file for a range of keys.  Null keys come first, null
    texts are empty, and every document ends with ``end_id``.  Returns the
    files in order: ``file``, ``first_token`` (ids in the files before it),
    ``tokens`` and ``documents``.
    """
    end = np.uint32(end_id).tobytes()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, key_type, tokens = text_encoder(tokenizer), None, None, 0
        for batch in batches:
            for one, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if writer is None:
                    name, out = new_file(folder, ".ids.zst")
                    writer, key_type, part = TokenFileWriter(out), batch.schema.field(0).type, one
                ids = encoder.encode(body) + end
                tokens += len(ids) // 4
                writer.append(one, ids)
        if writer is not None:
            writer.close(key_type)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], key_type), pa.array([name]), pa.array([tokens], pa.int64()),
                 pa.array([len(writer.keys)], pa.int64())], ["first_key", "file", "tokens", "documents"])

    key_type = rows.schema["key"].dataType.simpleString()
    files = materialize(rows.sortWithinPartitions("key").mapInArrow(
        write, f"first_key {key_type}, file string, tokens long, documents long"), "token-files")
    # One row per file, so one task can add them up.
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"),
                        "tokens", "documents")


def read_token_files(files: DataFrame, folder: str, key_type: str = "long") -> DataFrame:
    """Read all documents of ``files``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(folder, name) as data:
                    found = TokenFile(data)
                    ids = (found.frame(i) for i in range(len(found)))
                    figures = np.array([(len(x) // 4, zlib.crc32(x)) for x in ids], dtype=np.int64)
                counts = figures[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [found.keys, pa.array(first + np.cumsum(counts) - counts), pa.array(counts),
                     pa.array(figures[:, 1])], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_task_each(files.select("file", "first_token")).mapInArrow(read, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write token files to the shared folder and read all documents back."""
    folder = run_dir(docs.sparkSession, "tokens")
    files = write_token_files(docs, folder, tokenizer, end_id, key, text)
    return read_token_files(files, folder, docs.schema[key].dataType.simpleString())
