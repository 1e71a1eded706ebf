"""Joins of the warehouse: insert-if-absent guards and the lookups that
facts and totals make from posts into the other dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.schemas import HOUR


def days_in(df: DataFrame) -> list[tuple]:
    """Distinct (year, month, day) of a batch's hours: the only values that
    leave the executors, one per calendar day."""
    days = df.select(*HOUR[:3]).dropna().distinct()
    return sorted(tuple(d) for d in days.collect())


def restrict_to_days(existing: DataFrame, days: list[tuple]) -> DataFrame:
    """Keep only the given days of an hour-partitioned table, as a literal
    filter the scan turns into partition pruning."""
    if not days:
        return existing.where(F.lit(False))
    by_month: dict[tuple[int, int], list[str]] = {}
    for y, m, d in days:
        by_month.setdefault((int(y), int(m)), []).append(str(int(d)))
    return existing.where(F.expr(" OR ".join(
        f"(year = {y} AND month = {m} AND day IN ({', '.join(in_month)}))"
        for (y, m), in_month in sorted(by_month.items()))))


def new_rows_by_hour(incoming: DataFrame, existing: DataFrame, key: str,
                     hours_from: DataFrame | None = None) -> DataFrame:
    """Rows of ``incoming`` whose (key, hour) has no row in ``existing``:
    the insert-if-absent guard of every dimension.  The existing table is
    read only for the days the batch touches, taken from ``hours_from``
    (any frame whose hours cover the incoming ones, such as the rows before
    deduplication, which is cheaper to scan) or from ``incoming``.  A row
    without an hour equals no stored row and is always new."""
    existing = restrict_to_days(existing, days_in(incoming if hours_from is None else hours_from))
    return incoming.join(existing.select(key, *HOUR), [key, *HOUR], "left_anti")


def new_rows_by_key(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key has no row in ``existing``.  A stored table
    that is bucketed by the key is read in place, without a shuffle."""
    return incoming.join(existing.select(key), key, "left_anti")


def join_media(posts: DataFrame, media: DataFrame, keys: str = "media_ids",
               post_key: Sequence[str] = ("tweet_id",), media_key: str = "media_id") -> DataFrame:
    """Left join of posts to media whose id is one of the post's media keys.

    The keys are exploded (distinct per post) and equi-joined, giving a hash
    or sort-merge join instead of a nested loop over posts x media; the
    matches are joined back so that a post without any gives one
    null-extended row.
    """
    exploded = posts.select(*post_key, F.explode(F.array_distinct(keys)).alias(media_key)).distinct()
    matched = exploded.join(media, media_key, "inner")
    return posts.join(matched, list(post_key), "left")
