"""Benchmark decontamination by winnowed word n-grams.

Both sides keep the smallest of every few consecutive n-gram hashes.  Texts
that share a long enough run of words then share a kept hash, so an equi-join
of few fingerprints finds every shared run; the words around each match then
show how far it extends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize, number_rows, text_function

#: Words of an n-gram.  Of ``window - GRAM + 1`` consecutive ones the smallest hash is kept.
GRAM = 5
#: ASCII letters become lower case, digits stay, other ASCII characters separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PRINTS = ("struct<n_words:bigint,prints:array<struct<at:bigint,hash:bigint,need:int,size:int,before:int,"
          "words:array<string>>>>")
#: Entries of the table that tells which hashes the items may have.
FILTER_SIZE = 1 << 22


class WordHashes(dict):
    """Hashes of words, each computed once; starts anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def gram_hashes(hashes: np.ndarray, size: int, salt: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    total = np.full(len(hashes) - size + 1, salt, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash of every ``width`` consecutive ones."""
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def fingerprint(words: list[bytes], window: int, short: list[int], allowed: np.ndarray | None) -> list[tuple]:
    """Fingerprints of a text: place, hash, words that a match must span, words
    hashed, and the words around with the number of those before the place.

    ``short`` lists lengths below ``window`` that are matched as whole phrases:
    every run of that length is a fingerprint.  Only hashes in ``allowed`` count.
    """
    found = []
    kinds = [(GRAM, window)] * (len(words) >= window) + [(n, n) for n in short if len(words) >= n]
    if not kinds:
        return found
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    for size, need in kinds:
        # The span is part of the hash: phrases never meet winnowed n-grams.
        grams = gram_hashes(hashes, size, need)
        at = winnow(grams, window - size + 1) if need == window else np.arange(len(grams))
        if allowed is not None:
            at = at[allowed[grams[at] & np.uint64(len(allowed) - 1)]]
        for i in at.tolist():
            start = max(0, i + size - need)
            around = [w.decode(errors="replace") for w in words[start:i + need]]
            found.append((i, int(grams[i].astype(np.int64)), need, size, i - start, around))
    return found


def fingerprints(text: Column, window: int, short: list[int] | None, allowed=None) -> Column:
    """``n_words`` and ``prints`` of every whole text.  Without ``short``, a text
    of fewer than ``window`` words is itself one phrase."""
    names = ["at", "hash", "need", "size", "before", "words"]

    def take(texts: list[str | None]) -> pa.Array:
        rows, table = [], None if allowed is None else allowed.value
        for body in texts:
            words = words_of(body)
            phrases = short if short is not None else [len(words)] * (0 < len(words) < window)
            prints = fingerprint(words, window, phrases, table)
            rows.append({"n_words": len(words), "prints": [dict(zip(names, p)) for p in prints]})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("prints", pa.list_(pa.struct([
            ("at", pa.int64()), ("hash", pa.int64()), ("need", pa.int32()), ("size", pa.int32()),
            ("before", pa.int32()), ("words", pa.list_(pa.string()))])))]))

    return text_function(take, PRINTS)(text)


def matched_span(at: list, need: list, size: list, before: list, words: list, item_before: list,
                 item_words: list) -> pa.Array:
    """The words of a text around place ``at`` that equal those of the item,
    as start and end; null if the match spans fewer than ``need`` words."""
    spans = []
    for place, least, n, left, ours, other_left, theirs in zip(at, need, size, before, words, item_before, item_words):
        if ours[left:left + n] != theirs[other_left:other_left + n]:
            spans.append(None)
            continue
        down = up = 0
        while down < min(left, other_left) and ours[left - down - 1] == theirs[other_left - down - 1]:
            down += 1
        most = min(len(ours) - left, len(theirs) - other_left) - n
        while up < most and ours[left + n + up] == theirs[other_left + n + up]:
            up += 1
        spans.append({"start": place - down, "end": place + n + up} if down + n + up >= least else None)
    return pa.array(spans, pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find every word of ``docs`` that lies in a run of ``window`` words shared
    with an item, or in a whole item of fewer words.

    Words are runs of ASCII letters (in either case), digits and characters
    beyond ASCII.  Returns one row per document: ``key``, ``n_words``,
    ``n_hit`` (words that lie in shared runs), ``items`` (sorted keys, as
    strings, of items sharing a run) and ``spans`` (start and end of matches,
    which may overlap).  Null texts have no words; an item with a null key
    marks words but isn't listed.  Texts are read once.  A table of fixed size
    tells each task which hashes can match, so fingerprints that no item has
    are mostly dropped before the shuffle.  A passage that many items share is
    compared with the texts once; its items are attached afterwards.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM}")
    of_items = materialize(
        items.select(F.col(item_key).cast("string").alias("item"),
                     fingerprints(F.col(item_text), window, None).alias("p"))
        .select("item", F.explode("p.prints").alias("p")).select("item", "p.*")
        .withColumn("passage", F.sha2(F.concat_ws(" ", F.col("hash").cast("string"), F.col("before").cast("string"),
                                                  "words"), 256)), "item-prints")
    slots = of_items.select(F.col("hash").bitwiseAND(F.lit(FILTER_SIZE - 1)).alias("slot")).distinct().toPandas()
    allowed = np.zeros(FILTER_SIZE, bool)
    allowed[slots["slot"].to_numpy()] = True
    short = [r["need"] for r in of_items.where(F.col("need") < window).select("need").distinct().collect()]

    shared = docs.sparkSession.sparkContext.broadcast(allowed)
    scanned = materialize(
        docs.select(F.col(key), fingerprints(F.col(text), window, sorted(short), shared).alias("p"))
        .select(F.monotonically_increasing_id().alias("row"), key, "p.*"), "text-prints")
    theirs = of_items.dropDuplicates(["passage"]).select(
        "hash", "passage", F.col("before").alias("item_before"), F.col("words").alias("item_words"))
    span = text_function(matched_span, "struct<start:bigint,end:bigint>")
    matches = materialize(
        scanned.select("row", F.explode("prints").alias("p")).select("row", "p.*").join(theirs, "hash")
        .select("row", "passage", span("at", "need", "size", "before", "words", "item_before", "item_words").alias("span"))
        .where("span is not null"), "matches")
    listed = (matches.select("row", "passage").distinct().join(of_items.select("passage", "item").distinct(), "passage")
              .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    hits = (matches.groupBy("row").agg(F.collect_set("span").alias("spans"))
            .withColumn("n_hit", F.size(F.array_distinct(places)).cast("long")).join(listed, "row"))
    return (scanned.select("row", key, "n_words").join(hits, "row", "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that share no run of words with an item, with all
    their columns.  Each row is judged by its own text, whatever its key."""
    rows = number_rows(docs, "numbered")
    found = find_contamination(rows.select("number", F.col("doc")[text].alias("text")), items, key="number", **options)
    hit = materialize(found.where("n_hit > 0").select("number"), "contaminated")
    return rows.join(hit, "number", "left_anti").select("doc.*")
