"""Language identification with bit-sliced Bloom filters of letter n-grams.

All languages share one table of slots.  A slot holds a bit per language, so
looking up an n-gram ANDs a few slots and yields the set of all languages
whose profile contains it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import by_size, text_function

GRAM = 3
PROBES = 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter trigrams of all texts, and the text each is from.

    Other characters only mark where words begin and end; a trigram has a
    letter in its middle, so even a word of one letter has one.
    """
    joined = "\0".join(t or "" for t in texts)
    codes = letters()[np.frombuffer(f"\0{joined}\0".encode("utf-32-le"), np.uint32)]
    middle = np.flatnonzero(codes[1:-1])
    codes = codes.astype(np.uint64)
    # Three code points of 21 bits each fit into one number; then mix its bits.
    hashes = codes[middle] | codes[middle + 1] << np.uint64(21) | codes[middle + 2] << np.uint64(42)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    return hashes, np.searchsorted(ends, middle, side="right")


def grams_in_parts(text: str, size: int = 1_000_000) -> Iterator[np.ndarray]:
    """The hashes of ``grams([text])``, computed for ``size`` characters at a time."""
    for at in range(0, len(text), size):
        # One character more on either side shows what the trigrams at the cuts hold.
        part = text[max(at - 1, 0):at + size + 1]
        hashes, _ = grams([part])
        first = at > 0 and letters()[ord(part[0])] > 0
        last = at + size < len(text) and letters()[ord(part[-1])] > 0
        yield hashes[int(first):len(hashes) - int(last)]


def slots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The slots to look at for each hash; ``size`` is a power of two."""
    for probe in range(PROBES):
        yield (hashes >> np.uint64(21 * probe)) & np.uint64(size - 1)


class LanguageFilters:
    """Bloom filters of all languages, sliced by bit.

    ``table`` has one row per slot and one byte per eight languages.
    """

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table
        bits = np.unpackbits(table, axis=1, bitorder="little")[:, :len(languages)]
        #: How often each language contains an n-gram by mere chance.
        self.false_positives = bits.mean(axis=0) ** PROBES

    def counts(self, hashes: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
        """Per text and language, the n-grams that the language contains."""
        first, *others = slots(hashes, len(self.table))
        masks = self.table[first]
        for at in others:
            masks &= self.table[at]
        found = np.zeros((owners, 8 * self.table.shape[1]), np.int64)
        for byte in range(self.table.shape[1]):
            by_mask = np.bincount(owner * 256 + masks[:, byte], minlength=owners * 256).reshape(owners, 256)
            bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
            found[:, 8 * byte:8 * byte + 8] = by_mask @ bits.astype(np.int64)
        return found[:, :len(self.languages)]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language that contains most n-grams of each text, and the share
        of the text's n-grams that it contains.  Both counts are freed of the
        expected false positives."""
        totals = np.zeros(len(texts), np.int64)
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for start, end in by_size(texts):
            # A very long text is taken in parts, to bound memory.
            if end == start + 1 and texts[start]:
                parts = ((hashes, np.zeros(len(hashes), np.int64)) for hashes in grams_in_parts(texts[start]))
            else:
                parts = [grams(texts[start:end])]
            for hashes, owner in parts:
                totals[start:end] += np.bincount(owner, minlength=end - start)
                if self.languages:
                    counts[start:end] += self.counts(hashes, owner, end - start)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        chance = self.false_positives
        shares = (counts / np.maximum(totals, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9)
        best = shares.argmax(axis=1)
        scores = np.where(totals > 0, np.clip(shares[np.arange(len(texts)), best], 0.0, 1.0), 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), totals.tolist())], scores


def learn_filters(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  per_language: int = 3000, min_share: float = 0.1, size: int = 1 << 20) -> LanguageFilters:
    """Learn the profile of every value of ``lang`` from about ``per_language``
    texts each, picked by a hash of the key; rows without a language don't count.

    A language contains an n-gram that occurs at least twice in its texts and
    at least ``min_share`` times as often as in the language where it is most
    frequent, so that words borrowed or misplaced now and then stay out.
    """
    known = docs.where(F.col(lang).isNotNull()).select(
        F.col(key).alias("_key"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    seen = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in seen]
    if not languages:
        return LanguageFilters([], np.zeros((size, 1), np.uint8))
    wanted = F.create_map(*(F.lit(x) for r in seen for x in (r["lang"], min(1.0, per_language / r["count"]))))
    draw = F.shiftrightunsigned(F.xxhash64("_key"), 11) / F.lit(float(2**53))
    number = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for start, end in by_size(texts):
                hashes, owner = grams(texts[start:end])
                owner = of[start:end][owner]
                for i in np.unique(owner):
                    found, times = np.unique(hashes[owner == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), i, np.int32)), pa.array(found.view(np.int64)),
                         pa.array(times.astype(np.int64))], ["language", "gram", "n"])

    sample = known.where(draw < wanted[F.col("lang")]).select(number[F.col("lang")].alias("language"), "text")
    counted = (sample.mapInArrow(count, "language int, gram long, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    # Frequencies per text stand in for frequencies per n-gram: samples are of like size.
    size_of = F.create_map(*(F.lit(x) for i, r in enumerate(seen) for x in (i, float(min(per_language, r["count"])))))
    share = F.col("n") / size_of[F.col("language")]
    kept = (counted.withColumn("share", share)
            .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
            .where((F.col("n") >= 2) & (F.col("share") >= min_share * F.col("most"))))
    probes = F.array(*(F.shiftrightunsigned("gram", 21 * p).bitwiseAND(F.lit(size - 1)) for p in range(PROBES)))
    # One row per slot and eight languages at most, whatever the texts.
    bits = (kept.select(F.explode(probes).alias("slot"), F.expr("language div 8").alias("byte"),
                        F.expr("shiftleft(1, language % 8)").alias("bit"))
            .groupBy("slot", "byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
    table[bits["slot"].to_numpy(np.int64), bits["byte"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)
    return LanguageFilters(languages, table)


def language_of(text: Column, filters: LanguageFilters, spark) -> Column:
    """A struct of ``lang_pred`` (``und`` if the text has no letter) and ``score``."""
    shared = spark.sparkContext.broadcast(filters)

    def predict(texts: list[str | None]) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return text_function(predict, "struct<lang_pred:string,score:double>")(text)


def identify_languages(docs: DataFrame, filters: LanguageFilters, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Null texts and texts without letters are ``und`` with score 0, as is every
    text if no language was learned.  Only the text decides.
    """
    found = language_of(F.col(text), filters, docs.sparkSession)
    return docs.select(F.col(key), found.alias("_found")).select(key, "_found.*")


def drop_unknown_languages(docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5, lowest: float = 0.01,
                           text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a known language, with all their columns.

    Texts without letters go, and texts of which the likeliest language
    contains fewer than ``min_score`` of the n-grams.  Where the texts that
    ``lang`` rightly tells to be in that language score lower, their quantile
    ``lowest`` is the limit: few or short examples teach few n-grams, and
    texts like them stay.
    """
    found = language_of(F.col(text), filters, docs.sparkSession)
    told = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), found.alias("found"))
    usual = (told.where("lang = found.lang_pred").groupBy("lang")
             .agg(F.percentile_approx("found.score", lowest, 10_000).alias("score")).collect())
    # One number per language.
    limits = F.create_map(*(F.lit(x) for r in usual for x in (r["lang"], min(min_score, r["score"])))) if usual else None
    limit = F.lit(min_score) if limits is None else F.coalesce(limits[F.col("found.lang_pred")], F.lit(min_score))
    judged = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return judged.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= limit)).select("row.*")
