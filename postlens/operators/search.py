"""Keyword search over landed posts, as the search service would answer it:
English posts with a hashtag that contain an active term as a whole word,
newest first, at most 100 per term per request, over the six whole days
before the poll day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import contains_word, word_tokens
from postlens.operators.basic import top_k_per_group


def search_posts(posts: DataFrame, terms: DataFrame, lang: str = "en") -> DataFrame:
    """One row per distinct (term, id) of posts that match an active term.

    ``terms`` has columns ``term`` and ``active``.  Each post's distinct
    words are equi-joined with each term's first word (the small term table
    is broadcast by the planner when its size allows), and the candidates
    are then checked with the exact whole-word, case-insensitive rule.  No
    post is compared with every term.
    """
    tokens = word_tokens(F.col("term"))
    active = terms.where(F.col("active")).select(
        "term", F.try_element_at(tokens, F.lit(1)).alias("word"),
        # A term that is exactly one word matches on the word join alone.
        ((F.size(tokens) == 1) & (F.lower("term") == F.try_element_at(tokens, F.lit(1)))).alias("one_word"))
    wanted = posts.where((F.col("lang") == F.lit(lang)) & (F.size("hashtags") > 0)
                         & F.col("id").isNotNull())
    words = wanted.select("id", "created_at", "text", F.explode(word_tokens(F.col("text"))).alias("word"))
    candidates = words.join(active, "word").where(
        F.col("one_word") | contains_word(F.col("text"), F.col("term")))
    return candidates.groupBy("term", "id").agg(F.min("created_at").alias("created_at"))


def days_before(as_of: dt.date, days: int = 6) -> tuple[dt.datetime, dt.datetime]:
    """[as_of - days at 00:00 UTC, as_of at 00:00 UTC)."""
    end = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    return end - dt.timedelta(days=days), end


def in_window(ts: str, as_of: dt.date, days: int = 6):
    start, end = days_before(as_of, days)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


def recent_posts(posts: DataFrame, as_of: dt.date, days: int = 6) -> DataFrame:
    """Distinct post ids created in the ``days`` whole days before
    ``as_of``, excluding that day, with their creation time."""
    kept = posts.where(F.col("id").isNotNull() & in_window("created_at", as_of, days))
    return kept.groupBy("id").agg(F.min("created_at").alias("created_at"))


def cap_per_keyword(matches: DataFrame, n: int = 100, keyword: str = "term") -> DataFrame:
    """At most ``n`` newest rows per keyword (ties: larger id as a number
    first), ranked from 1.  The planner keeps each task's own best ``n`` per
    keyword before the shuffle, so a hot keyword sends few rows."""
    order = [F.col("created_at").desc(), F.col("id").try_cast("decimal(38,0)").desc(), F.col("id").desc()]
    ranked = top_k_per_group(matches, [keyword], order, n)
    return ranked.select(keyword, "rank", *[c for c in matches.columns if c != keyword])


def fetch_round(posts: DataFrame, terms: DataFrame, as_of: dt.date, n: int = 100,
                days: int = 6) -> DataFrame:
    """One emulated poll round: per active term the ``n`` newest matching
    posts of the look-back window, all stamped with the next batch id (one
    more than the largest delivered so far)."""
    # The window comes first, so older posts are never read or split into words.
    matches = search_posts(posts.where(in_window("created_at", as_of, days)), terms)
    capped = cap_per_keyword(matches, n)
    next_batch = posts.select((F.coalesce(F.max("batch_id"), F.lit(0)) + 1).cast("int")).scalar()
    return capped.select("term", "rank", "id", "created_at", next_batch.alias("batch_id"))
