"""The four facts, derived from the dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import is_weekend
from postlens.functions.values import array_length
from postlens.operators.basic import conditional_distinct_counts
from postlens.operators.joins import new_rows_by_key

TOTALS_MEASURES = [
    "count_weekend_tweets",
    "count_week_tweets",
    "verified_user_count",
    "protected_user_count",
    "high_popularity_user_count",
    "middle_popularity_user_count",
    "low_popularity_user_count",
    "photo_media_count",
    "video_media_count",
    "city_count",
    "limited_reply_tweet_count",
]


def fact_post_engagement(posts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct post version of engagement counters with its
    hashtag and media-key counts (repeats counted, null array 0), for post
    ids the stored fact does not hold yet.  Hours play no part."""
    rows = posts.select(
        "tweet_id", "like_count", "retweet_count", "reply_count", "quote_count",
        "impression_count",
        array_length(F.col("hashtags_list")).alias("hashtags_count"),
        array_length(F.col("media_ids")).alias("media_count"),
    ).distinct()
    return rows if existing is None else new_rows_by_key(rows, existing, "tweet_id")


def fact_user_activity(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct (user, lifetime post count, followers,
    following), for user ids the stored fact does not hold yet.  The post
    count is the profile's own figure, not a count of landed posts."""
    rows = users.select("user_id", "tweet_count", "followers_count", "following_count").distinct()
    return rows if existing is None else new_rows_by_key(rows, existing, "user_id")


def fact_user_posts(posts: DataFrame, users: DataFrame, media: DataFrame) -> DataFrame:
    """One row per post: its author when that id is a known user (else
    null; the largest id if its rows disagree), its largest hashtag count, and the number of distinct keys among
    its media ids that are known media items.

    Every input is first reduced to distinct keys, so no join fans out: the
    media match is an equi-join of exploded (post, key) pairs against known
    media ids, and the author match joins one row per post and author to one
    row per user.  Adaptive execution splits the partition of an account with very
    many posts.
    """
    per_author = posts.groupBy("tweet_id", "author_id").agg(
        F.max(array_length(F.col("hashtags_list"))).alias("num_hashtags"))
    known_users = users.select(F.col("user_id").alias("author_id")).distinct()
    known_users = known_users.withColumn("user_id", F.col("author_id"))
    with_author = per_author.join(known_users, "author_id", "left").groupBy("tweet_id").agg(
        F.max("user_id").alias("user_id"), F.max("num_hashtags").alias("num_hashtags"))
    keys = posts.select("tweet_id", F.explode("media_ids").alias("media_id")).distinct()
    known_media = media.select("media_id").distinct()
    media_counts = keys.join(known_media, "media_id", "left_semi").groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("num_media"))
    return with_author.join(media_counts, "tweet_id", "left").select(
        "tweet_id", "user_id", "num_hashtags",
        F.coalesce(F.col("num_media"), F.lit(0)).cast("long").alias("num_media"),
    )


def totals_measures(weekend_days: tuple[int, ...] = (6, 7)) -> dict[str, tuple[str, dict[str, Column]]]:
    """For every dimension its key and which of its rows make a key count, by measure."""
    weekend, tier = is_weekend(F.col("tweet_date"), weekend_days), F.col("user_popularity")
    return {
        "dim_post": ("tweet_id", {
            "count_weekend_tweets": weekend,
            "count_week_tweets": ~weekend,
            "limited_reply_tweet_count": F.col("who_can_reply") != F.lit("everyone"),
        }),
        "dim_user": ("user_id", {
            "verified_user_count": F.col("verified"),
            "protected_user_count": F.col("protected"),
            "high_popularity_user_count": tier == F.lit("High"),
            "middle_popularity_user_count": tier == F.lit("Middle"),
            "low_popularity_user_count": tier == F.lit("Low"),
        }),
        "dim_media": ("media_id", {
            "photo_media_count": F.col("media_type") == F.lit("photo"),
            "video_media_count": F.col("media_type") == F.lit("video"),
        }),
        "dim_place": ("place_id", {
            "city_count": F.col("place_type") == F.lit("city"),
        }),
    }


def fact_totals(posts: DataFrame, users: DataFrame, media: DataFrame,
                places: DataFrame, weekend_days: tuple[int, ...] = (6, 7)) -> DataFrame:
    """One row of eleven exact distinct counts.

    Users, media and places count only when some post refers to them, so
    each is first semi-joined to the distinct references of the posts; each
    entity is then reduced to one flag row per key and the flags summed.
    """
    authors = posts.select(F.col("author_id").alias("user_id")).distinct()
    keys = posts.select(F.explode("media_ids").alias("media_id")).distinct()
    locations = posts.select(F.col("tweet_location").alias("place_id")).distinct()
    rows = {"dim_post": posts.select("tweet_id", "tweet_date", "who_can_reply"),
            "dim_user": users.join(authors, "user_id", "left_semi"),
            "dim_media": media.join(keys, "media_id", "left_semi"),
            "dim_place": places.join(locations, "place_id", "left_semi")}
    return conditional_distinct_counts(
        {name: (rows[name], *measures) for name, measures in totals_measures(weekend_days).items()}, TOTALS_MEASURES)
