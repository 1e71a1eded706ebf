"""Stored search responses (one row per fetched page) and their parts.

A page carries its posts in ``data`` and side lists of users, media and
places in ``includes``.  Everything here works inside one page row with
higher-order functions, so splitting and looking up never shuffles: a page is
at most a few hundred entries, however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import PAGE, SEARCH_PAGES

PAGE_COLUMNS = ["page_id", "term", "round_no", "fetched_at"]


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored pages with ``body`` parsed by the declared page schema into a
    ``page`` struct column; the raw ``body`` text is kept beside it."""
    pages = spark.read.schema(SEARCH_PAGES).parquet(path)
    return parse_pages(pages)


def parse_pages(pages: DataFrame) -> DataFrame:
    return pages.withColumn("page", F.from_json("body", PAGE))


def last_entries(entries: Column, key: str) -> Column:
    """Keep, for each key value, only the last entry of an array that has
    it: the later entry of a page wins.  Quadratic in the array length, which
    a page bounds, and free of any shuffle."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries)),
            lambda later: later[key].eqNullSafe(e[key]),
        ),
    )


def lookup(entries: Column, key: str, value: Column) -> Column:
    """The last entry of ``entries`` whose ``key`` equals ``value``, or null
    on a miss, an absent list or a null value."""
    return F.try_element_at(F.filter(entries, lambda e: e[key] == value), F.lit(-1))


def page_posts(pages: DataFrame) -> DataFrame:
    """One row per post of every page with its 0-based position.
    Re-fetched pages give their posts again under their own page_id."""
    return pages.select(
        "page_id", F.posexplode("page.data").alias("position", "post")
    ).select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("post.id").alias("id"),
        F.col("post.author_id").alias("author_id"),
        F.col("post.created_at").alias("created_at"),
        F.col("post.text").alias("text"),
        F.col("post.lang").alias("lang"),
        F.col("post.attachments.media_keys").alias("media_keys"),
        F.col("post.geo.place_id").alias("place_id"),
        F.col("post.public_metrics.like_count").alias("like_count"),
    )


def page_users(pages: DataFrame) -> DataFrame:
    """One row per page and user id, the later entry of a page winning."""
    users = last_entries(F.col("page.includes.users"), "id")
    return pages.select("page_id", F.explode(users).alias("u")).select(
        "page_id",
        F.col("u.id").alias("user_id"),
        F.col("u.username").alias("username"),
        F.col("u.verified").alias("verified"),
        F.col("u.protected").alias("protected"),
        F.col("u.public_metrics.followers_count").alias("followers_count"),
        F.col("u.public_metrics.following_count").alias("following_count"),
        F.col("u.public_metrics.tweet_count").alias("tweet_count"),
    )


def page_media(pages: DataFrame) -> DataFrame:
    """One row per page and media key, the later entry winning."""
    media = last_entries(F.col("page.includes.media"), "media_key")
    return pages.select("page_id", F.explode(media).alias("m")).select(
        "page_id",
        F.col("m.media_key").alias("media_key"),
        F.col("m.type").alias("media_type"),
    )


def page_places(pages: DataFrame) -> DataFrame:
    """One row per page and place id, the later entry winning; bbox keeps
    the JSON text it was sent as."""
    places = last_entries(F.col("page.includes.places"), "id")
    return pages.select("page_id", F.explode(places).alias("p")).select(
        "page_id",
        F.col("p.id").alias("place_id"),
        F.col("p.name").alias("name"),
        F.col("p.full_name").alias("full_name"),
        F.col("p.country").alias("country"),
        F.col("p.country_code").alias("country_code"),
        F.col("p.place_type").alias("place_type"),
        F.col("p.geo.bbox").alias("bbox"),
    )
