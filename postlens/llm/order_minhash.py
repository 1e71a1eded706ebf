"""Document fingerprints by Order MinHash.

A fingerprint keeps, for each of many orders of all k-mers, the text of the
smallest few k-mers in the order in which the document has them.  Documents
match in such a part if they share these k-mers and their order, so moved
passages count as changes, as they do for the edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import text_function

#: Numbers that are hashed at once, so that they stay in the processor's cache.
BLOCK = 1 << 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly, in place."""
    x ^= x >> np.uint64(32)
    x *= FACTOR
    x ^= x >> np.uint64(29)
    return x


def kmer_hashes(text: str, k: int) -> np.ndarray:
    """A hash of every run of ``k`` code points; a shorter text is one run."""
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    k, covered = min(k, len(hashes)), 1
    while covered < k:  # two runs, which may overlap, make a longer one
        step = min(covered, k - covered)
        hashes = scramble(hashes[:-step] * FACTOR + hashes[step:])
        covered += step
    return hashes


def numbered_kmers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all k-mers and a 32-bit hash of each with its number among
    equal ones, so that a repeated k-mer counts once for every occurrence."""
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    at = np.arange(len(hashes), dtype=np.uint64)
    # Equal k-mers end up side by side, in text order.
    ordered = np.sort((hashes & ~places) | at)
    number = np.zeros(len(hashes), np.uint64)
    repeated = np.flatnonzero((ordered[1:] ^ ordered[:-1]) <= places) + 1
    if len(repeated):
        run = np.ones(len(repeated), bool)
        run[1:] = np.diff(repeated) > 1
        nth = np.arange(len(repeated))
        number[repeated] = nth - np.maximum.accumulate(np.where(run, nth, 0)) + 1
    place = (ordered & places).astype(np.int64)
    return place, (scramble(hashes[place] + number * FACTOR) >> np.uint64(32)).astype(np.uint32)


def order_signature(text: str | None, orders: np.ndarray, k: int, chosen: int) -> np.ndarray:
    """The parts of a text's fingerprint, one for each of ``orders``."""
    if not text:
        return np.zeros(len(orders), np.int32)
    hashes = kmer_hashes(text, k)
    place, numbered = numbered_kmers(hashes)
    picked = np.empty((len(orders), chosen), np.int64)
    rows = min(len(orders), max(1, BLOCK // len(numbered)))
    block = np.empty((rows, len(numbered)), np.uint32)
    for start in range(0, len(orders), rows):
        some = orders[start:start + rows, None]
        ranks = np.multiply(numbered, some, out=block[:len(some)])
        for j in range(chosen):
            smallest = ranks.argmin(axis=1)
            picked[start:start + rows, j] = place[smallest]
            ranks[np.arange(len(some)), smallest] = np.iinfo(np.uint32).max
    picked.sort(axis=1)
    parts = np.zeros(len(orders), np.uint64)
    for j in range(chosen):
        parts = scramble(parts * FACTOR + hashes[picked[:, j]])
    return (parts >> np.uint64(32)).astype(np.uint32).view(np.int32)


def order_fingerprint(text: Column, parts: int = 64, k: int = 8, chosen: int = 2) -> Column:
    """The fingerprint of whole texts as an array of ``parts`` integers.

    Every part stands for the ``chosen`` smallest k-mers of ``k`` characters in
    an order of its own.  Equal texts have equal fingerprints; null and empty
    texts have zeros only.  Texts of fewer k-mers use what they have.  A worker
    needs about 60 bytes for each character of its longest text.
    """
    # A product with an odd factor orders hashes anew and loses none.
    orders = np.random.default_rng(0).integers(0, 1 << 32, parts, np.uint32) | np.uint32(1)

    def fingerprints(texts: list[str | None]) -> pa.Array:
        found = [order_signature(t, orders, k, chosen) for t in texts]
        flat = np.concatenate(found) if found else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * parts, flat)

    return text_function(fingerprints, "array<int>")(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1; null if one is missing."""
    return F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("int")), F.lit(0),
                       lambda total, same: total + same, lambda total: total / F.size(one))


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One row per row of ``docs``, repeated rows included: ``key`` and ``fingerprint``."""
    return docs.select(key, order_fingerprint(F.col(text), **how).alias("fingerprint"))
