"""Spelling variants: words one edit apart, grouped under their usual form.

Letters are reduced to a few symbols.  Words one edit apart are then at most one
edit apart as reduced words, of which there are few, so that all edits of a
reduced word can be looked up.  The words themselves decide.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import CHUNK_CHARS, materialize

#: Words consist of ASCII letters and the characters from À to ÿ.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
#: By Latin-1 bytes, of which every character has one: A to Z become lower-case, the rest separates words.
WORD_BYTES = bytes(b if chr(b) in LETTERS else b + 32 if b < 0x80 and chr(b).isupper() else 32 for b in range(256))
#: Different words that a task counts before it hands them on.
HELD_WORDS = 1_000_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts with its number of occurrences: ``word``, ``n``.
    Only the letters A to Z are lower-cased; null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                letters, start = (body or "").encode("latin-1", "replace").translate(WORD_BYTES), 0
                while start < len(letters):  # in parts of limited size
                    end = letters.find(b" ", start + CHUNK_CHARS)
                    end = len(letters) if end < 0 else end
                    found.update(letters[start:end].split())
                    start = end
            if len(found) > HELD_WORDS:
                yield counted()
                found.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column, symbols: str) -> Column:
    """The word with each letter replaced by the symbol that a hash gives it."""
    return F.translate(word, LETTERS, "".join(symbols[zlib.crc32(c.encode()) % len(symbols)] for c in LETTERS))


def one_edit_away(word: Column, symbols: str) -> Column:
    """The word itself and all that one deleted, replaced or inserted symbol makes of it."""
    def edits(at: Column) -> Column:
        replaced = [F.overlay(word, F.lit(s), at, F.lit(1)) for s in ("", *symbols)]
        inserted = [F.overlay(word, F.lit(s), at, F.lit(0)) for s in symbols]
        return F.array(*replaced, *inserted)

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(word) + 1), edits)))


def near_words(words: DataFrame, symbols: str = "01234") -> DataFrame:
    """All pairs of ``words`` that differ by exactly one inserted, deleted or
    replaced character, in both directions: ``word``, ``near``, ``near_n``.

    More ``symbols`` mean more edits to look up and fewer words to compare.
    """
    coded = words.select("word", "n", reduced(F.col("word"), symbols).alias("code"))
    codes = coded.select("code").distinct()
    # Nearness has no direction, so one of two reduced words looks up the other.
    near_codes = (codes.select("code", F.explode(one_edit_away(F.col("code"), symbols)).alias("near_code"))
                  .where(F.col("code") <= F.col("near_code"))
                  .join(codes.select(F.col("code").alias("near_code")), "near_code", "left_semi"))
    others = coded.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = coded.join(near_codes, "code").join(others, "near_code").where(
        ((F.col("code") < F.col("near_code")) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    there = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def follow_forms(forms: DataFrame) -> DataFrame:
    """Add ``root``: where the forms of ``word`` lead in the end, itself if it has none.

    Each pass doubles the steps taken.  A form has more occurrences than its
    word, so there are no loops.
    """
    steps = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not steps.where("moved").isEmpty()
    return forms.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3,
                      times: int = 2) -> DataFrame:
    """The words of all texts with the form of which each seems to be a variant.

    Words have at least ``shortest`` letters and ``least`` occurrences, ``n``.
    ``form`` is the most frequent word one edit away (ties: the first in order of
    characters) if it occurs at least ``times`` as often, else null; ``form_n`` is
    its number.  ``n_near`` counts all words one edit away.  ``root`` is the last
    of a chain of forms.  Null texts have no words, repeated rows count again.
    """
    words = materialize(count_words(docs, text).where((F.col("n") >= least) & (F.length("word") >= shortest)), "words")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.col1") >= times * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.col1")).alias("form_n")), "forms")
    return follow_forms(forms).select("word", "form", "root", "n", "n_near", "form_n")
