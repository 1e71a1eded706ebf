"""Packing of token sequences by the histogram of their lengths."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize, number_in_group, text_function
from postlens.llm.tokens import text_encoder

PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's ids, with ``end_id`` after the last, into pieces of
    ``capacity`` ids and a shorter rest.  A null text is an empty one.

    Returns ``key``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian unsigned 32-bit integers) and ``doc_tokens``.
    """
    end, step = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(texts: list[str | None]) -> pa.Array:
        encoder, found = text_encoder(tokenizer), []
        for body in texts:
            ids = encoder.encode(body) + end
            found.append([(at // 4, len(piece := ids[at:at + step]) // 4, zlib.crc32(piece), len(ids) // 4)
                          for at in range(0, len(ids), step)])
        flat = np.array([p for pieces in found for p in pieces], dtype=np.int64).reshape(-1, 4)
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        names = ["start", "length", "ids_crc32", "doc_tokens"]
        fields = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(4)], names)
        return pa.ListArray.from_arrays(pa.array(offsets), fields)

    pieces = text_function(cut, PIECES)(F.col(text))
    return docs.select(F.col(key), F.explode(pieces).alias("piece")).select(key, "piece.*")


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence, each with its number of
    sequences, for ``histogram`` (pieces per length).

    Lengths are placed longest first, all pieces of a length at once, into the
    open patterns with the most room left; what finds no room opens new ones.
    """
    open_patterns: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, patterns in open_patterns.items() if patterns), default=0)
            if room < length:
                open_patterns[capacity - length].append(((length,), left))
                break
            pattern, count = open_patterns[room].pop()
            used = min(count, left)
            if count > used:
                open_patterns[room].append((pattern, count - used))
            open_patterns[room - length].append(((*pattern, length), used))
            left -= used
    return [p for room in sorted(open_patterns) for p in open_patterns[room]]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: pieces of a
    length ranked from ``first rank`` on lie at ``offset`` of the sequences
    from ``first sequence`` on."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Only the histogram (at most ``capacity`` rows) and the patterns made from
    it leave the executors.  Pieces are then ranked among those of equal
    length, and the rank tells a piece its pattern, sequence and offset.
    ``pieces`` is read twice and should be a stored table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(pack_histogram(histogram, capacity))
    # One sortable number from a length and a rank.
    keys = (table[:, 0] << 45) + table[:, 1]

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        ranks = rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (length.to_numpy(zero_copy_only=False) << 45) + ranks, side="right") - 1
        sequence = table[at, 2] + ranks - table[at, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(table[at, 3])], ["sequence_id", "offset"])

    ranked = number_in_group(pieces, "length", [key, "start", "ids_crc32"], "_rank")
    placed = F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>").asNondeterministic()
    return (ranked.withColumn("_place", placed(F.col("length"), F.col("_rank")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``key``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Each token lies in exactly
    one piece and sequences are filled from offset 0 without gaps.  Every
    document, also one with a null key or an empty text, has at least the
    end token.  Texts are tokenized once; only figures are stored and ranked.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, capacity, key, text), "pieces")
    return pack_pieces(pieces, capacity, key)
