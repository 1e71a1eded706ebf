"""How far the sources of a corpus differ in their words, language by language.

Each document is split into terms by one pass of a translation table over its
bytes: letters are lower-cased, everything else becomes a blank.  Only terms
that occur are counted and stored; what the absent ones add follows from the
group sizes.  All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import CHUNK_CHARS, materialize

#: ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 1_000_000
#: Shares are stated in parts of this number.
WHOLE = 1_000_000_000


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of limited size."""
    blanked, start = text.translate(TERM_BYTES), 0
    while start < len(blanked):
        end = blanked.find(b" ", start + CHUNK_CHARS)
        end = len(blanked) if end < 0 else end
        yield blanked[start:end].split()
        start = end


def count_terms(docs: DataFrame, group: list[str], text: str = "text") -> DataFrame:
    """Partial counts of the terms of each group: the columns ``group``,
    ``term``, ``docs`` (documents with the term) and ``count`` (occurrences).

    Each task adds up what it reads, so even a term of every document costs few
    rows.  An empty term stands for the group itself, so that groups without
    terms appear too.  Nulls in ``group`` or ``text`` count as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for names, (in_docs, occurrences) in found.items():
                terms = [b"", *occurrences]
                columns = [pa.array([name] * len(terms), pa.string()) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(terms, pa.binary()), pa.array([in_docs[t] for t in terms], pa.int64()),
                     pa.array([occurrences[t] for t in terms], pa.int64())], [*group, "term", "docs", "count"])
            found.clear()

        for batch in batches:
            for *names, body in zip(*(c.to_pylist() for c in batch.columns)):
                in_docs, occurrences = found[tuple(names)]
                document = Counter()
                for terms in term_lists(body):
                    document.update(terms)
                    occurrences.update(terms)
                in_docs.update(document.keys())
            if sum(len(occurrences) for _, occurrences in found.values()) > HELD_TERMS:
                yield from counted()
        yield from counted()

    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in group]
    rows = docs.select(*names, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = ", ".join([*(f"`{c}` string" for c in group), "term binary, docs long, count long"])
    return rows.mapInArrow(count, schema).withColumn("term", F.col("term").cast("string"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group, in parts of ``WHOLE`` and never 0.
    Counted in decimals, since the product outgrows 64 bits in a large corpus."""
    part = F.lit(WHOLE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", part, (total + terms).cast("decimal(19,0)")) + 1


def excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def add_up_pairs(shares: DataFrame) -> DataFrame:
    """Sum over all terms how much each source departs from each other one.

    ``shares`` has ``lang`` and ``shares``, the share of one term in each source
    of the language.  Returns ``lang`` and the places ``at`` and ``other``
    of two sources with ``value``, to be added up.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            numbers = langs.indices.to_numpy()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.column(1).take(pa.array(np.flatnonzero(numbers == number)))
                p = rows.flatten().to_numpy().reshape(len(rows), -1)
                total = totals.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
                for at in range(p.shape[1]):
                    gap = p[:, at:at + 1] - p
                    total[at] += (gap * gap // p).sum(axis=0)
        for lang, total in totals.items():
            for at, values in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(np.full(len(values), at, np.int32)),
                     pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)],
                    ["lang", "at", "other", "value"])

    return shares.mapInArrow(add, "lang string, at int, other int, value long")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """Compare the sources of every language by the terms they use.

    A language keeps the terms of at least ``least_docs`` of its documents.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: how far the source departs from another one, ``item``,
      summed over all kept terms (0 if there are none);
    - part ``term``: the ``top`` terms that the source uses more than its language does.

    Both measure a share p against a share q by (p - q)² / q, in parts of
    ``WHOLE`` and rounded down.  Ranks start at 1 with the highest value; ties go
    by name.  Null texts, languages and sources count as empty, repeated rows as
    documents of their own.  A task needs memory for one number per pair of a
    language's sources, as the result does.
    """
    counted = count_terms(docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"),
                                      F.col(text).alias("text")), ["lang", "source"])
    # Rows meet by term once; grouping by source, then without, needs no other shuffle.
    per_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    kept = materialize(per_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"),
        F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("by_source"))
        .where((F.col("docs") >= least_docs) | (F.col("term") == "")), "terms")
    terms = kept.where(F.col("term") != "")

    # One row per source of a language: its counted terms and its place among them.
    sizes = kept.select("lang", F.explode("by_source").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total"))
    sources = materialize(
        sizes.join(vocabulary, "lang", "left").fillna(0)
        .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    own = terms.select("lang", "term", F.col("count").alias("lang_count"),
                       F.explode("by_source").alias("source", "count"))
    p = share(F.col("count"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    typical = (own.where(F.col("count") > 0).join(sources, ["lang", "source"])
               .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
               .where(F.col("p") > F.col("q"))
               .select("lang", "source", F.lit("term").alias("part"), "item", excess(F.col("p"), F.col("q")).alias("value")))

    in_order = sources.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("at", "source", "total", "terms"))).alias("sources"))
    shares = terms.join(in_order, "lang").select("lang", F.transform(
        "sources", lambda s: share(F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["total"], s["terms"]))
        .alias("shares"))
    sums = add_up_pairs(shares).groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("at").alias("other"), F.col("source").alias("item"))
    pairs = (sources.select("lang", "source", "at").join(others, "lang").where(F.col("source") != F.col("item"))
             .join(sums, ["lang", "at", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))
