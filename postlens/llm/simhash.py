"""Near-duplicates by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize, number_rows, text_function
from postlens.llm.components import connected_components

#: Fingerprints are split into this many segments of equal width for their bit counts.
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
#: Tiles of one bit count that a task compares with all tiles of another.
TILES_PER_TASK = 8
#: Hashes whose bits are counted at once, to bound memory for long texts.
HASHES = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Words are cut at ASCII white space after lower-casing A-Z.  A bit is set
    if more than half of the shingles' XXH64 hashes (seed 42), repeats
    included, have it set.  A text of fewer words is one shingle; a text
    without words has fingerprint zero.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    # A shingle is a slice of the words joined by single spaces.
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[at:at + HASHES], ends[at:at + HASHES])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``fingerprint`` of every whole text, as a signed long."""
    def hashed(texts: list[str | None]) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(key), text_function(hashed, "long")(F.col(text)).alias("fingerprint"))


def link_tiles(left: np.ndarray, right: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between two tiles of unsigned fingerprints that join them as all pairs
    within ``distance`` bits would, without the pairs that add nothing."""
    group = np.arange(len(left) + len(right))
    links = []
    for at in range(0, len(left), 256):
        near = np.bitwise_count(left[at:at + 256, None] ^ right[None, :]) <= distance
        for i in np.flatnonzero(near.any(axis=1)):
            matches = np.flatnonzero(near[i])
            others, first = np.unique(group[len(left) + matches], return_index=True)
            own = group[at + i]
            new = others != own
            if new.any():
                links += [(at + int(i), int(j)) for j in matches[first[new]]]
                group[np.isin(group, others)] = own
    return links


def link_fingerprints(distinct: DataFrame, distance: int, tile: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column
    ``fingerprint``) within ``distance`` bits of each other.

    Two fingerprints differ in at least as many bits as their bit counts do,
    summed over segments.  Fingerprints of equal bit counts form tiles of at
    most ``tile`` rows, and only tiles whose counts are within ``distance``
    are compared, each pair of tiles once and in full.  The tiles of a frequent
    bit count are dealt over several tasks.
    """
    mask = (1 << SEGMENT_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * SEGMENT_BITS).bitwiseAND(F.lit(mask)))
              for i in range(SEGMENTS)]
    base = SEGMENT_BITS + 1 + 2 * distance  # room for neighbours beyond 0 and the width
    number = reduce(lambda n, c: n * base + c + distance, counts, F.lit(0).cast("long"))
    rows = distinct.select(number.alias("counts"), "fingerprint").repartition("counts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows to tiles: one row of packed fingerprints each."""
        def made(counts: int, held: list[np.ndarray], number: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "counts": pa.array([counts], pa.int64()), "part": pa.array([number], pa.int32()),
                "prints": pa.array([np.concatenate(held).tobytes()], pa.binary())})

        last, held, size, part = None, [], 0, 0
        for batch in batches:
            keys, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                if keys[start] != last:
                    if held:
                        yield made(last, held, part)
                    last, held, size, part = int(keys[start]), [], 0, 0
                while start < end:
                    taken = prints[start:min(end, start + tile - size)]
                    held.append(taken)
                    size, start = size + len(taken), start + len(taken)
                    if size == tile:
                        yield made(last, held, part)
                        held, size, part = [], 0, part + 1
        if held:
            yield made(last, held, part)

    tiles = materialize(rows.sortWithinPartitions("counts").mapInArrow(
        cut, "counts long, part int, prints binary"), "tiles")

    steps = [s for s in product(range(-distance, distance + 1), repeat=SEGMENTS) if sum(map(abs, s)) <= distance]
    shifts = sorted({reduce(lambda n, d: n * base + d, s, 0) for s in steps})
    near = F.explode(F.array([F.col("counts") + F.lit(s) for s in shifts if s >= 0]))
    left = tiles.select(F.col("counts").alias("left_counts"), F.col("part").alias("left_part"),
                        F.col("prints").alias("left_prints"), near.alias("counts"),
                        F.floor(F.col("part") / TILES_PER_TASK).cast("int").alias("deal"))
    # Each tile goes to as many tasks as the bit counts near its own are dealt over.
    deals = left.groupBy("counts").agg(F.max("deal").alias("last"))
    right = tiles.join(deals, "counts").withColumn("deal", F.explode(F.sequence(F.lit(0), F.col("last"))))
    pairs = (left.join(right, ["counts", "deal"]).where("left_counts < counts or left_part <= part")
             .select("left_prints", "prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(*(c.to_pylist() for c in batch.columns)):
                left, right = (np.frombuffer(x, np.uint64) for x in (one, other))
                found = np.array(link_tiles(left, right, distance), dtype=np.int64).reshape(-1, 2)
                ends = left[found[:, 0]].view(np.int64), right[found[:, 1]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long").where("a != b")


def simhash_components(docs: DataFrame, distance: int = 2, shingle: int = 3,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits,
    directly or through others.

    Returns ``key``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest key of the group (the document's own if it stands alone).  Texts
    are read once.  Documents of one fingerprint are compared as one, so any
    number of copies costs no more than one text.  Documents with a null key
    get a component if another document of their group has a key.
    """
    prints = materialize(fingerprints(docs, shingle, key, text), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    links = link_fingerprints(first, distance)
    parts = connected_components(links)
    # Components are numbered by fingerprint; find each one's smallest key.
    placed = materialize(
        first.join(parts, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "components")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    Keeps the row with the smallest key; a null key comes last, and of equal
    keys one row stays.  Only keys are shuffled to find what goes.
    """
    rows = number_rows(docs, "numbered")
    place = F.struct(F.col("doc")[key].isNull().alias("last"), F.col("doc")[key].alias("key"), "number")
    found = simhash_components(rows.select(place.alias("place"), F.col("doc")[text].alias("text")),
                               distance, shingle, "place", "text")
    gone = materialize(found.where("place.number != component_id.number").select("place.number"), "copies")
    return rows.join(gone, "number", "left_anti").select("doc.*")
