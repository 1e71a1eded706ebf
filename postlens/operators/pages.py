"""Checks over stored search pages: repeated fetches and lookup misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body repeats, byte for byte, an earlier page of the same
    term: the earliest such page and how many rounds later this one came.

    Bodies are read once and compared by their SHA-256 digest and length.  The
    earliest page of each digest is found with partial aggregates and joined
    back, so a page that was fetched over and over is never one task's work.
    """
    keys = ["term", "digest", "size"]
    keyed = pages.select("page_id", "term", "round_no", "fetched_at",
                         F.sha2(F.col("body"), 256).alias("digest"), F.length("body").alias("size")).checkpoint()
    first = (keyed.groupBy(*keys).agg(F.min(F.struct("fetched_at", "page_id", "round_no")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(*keys, "first"))
    return keyed.join(first, keys).where("page_id != first.page_id").select(
        "page_id", F.col("first.page_id").alias("first_page_id"),
        (F.col("round_no") - F.col("first.round_no")).cast("int").alias("rounds_later"))


def page_lookup_misses(pages: DataFrame) -> DataFrame:
    """Per page: posts, and posts whose author, first media key or place is
    not listed in the page's side lists (an absent list misses everything)."""
    inc = F.col("page.includes")

    def listed(entries, key, value):
        return F.coalesce(F.exists(entries, lambda e: e[key] == value), F.lit(False))

    def flags(p):
        first_key = F.try_element_at(p["attachments"]["media_keys"], F.lit(1))
        place = p["geo"]["place_id"]
        return F.struct(
            (p["author_id"].isNotNull() & ~listed(inc["users"], "id", p["author_id"])).cast("int").alias("a"),
            (first_key.isNotNull() & ~listed(inc["media"], "media_key", first_key)).cast("int").alias("m"),
            (place.isNotNull() & ~listed(inc["places"], "id", place)).cast("int").alias("p"),
        )

    per_post = F.transform(F.col("page.data"), flags)

    def total(field):
        summed = F.aggregate(per_post, F.lit(0).cast("long"), lambda acc, x: acc + x[field])
        return F.coalesce(summed, F.lit(0).cast("long"))

    return pages.select(
        "page_id",
        F.coalesce(F.size("page.data"), F.lit(0)).cast("long").alias("posts"),
        total("a").alias("author_misses"), total("m").alias("media_misses"),
        total("p").alias("place_misses"),
    )
