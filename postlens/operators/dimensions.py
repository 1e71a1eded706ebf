"""The four dimensions, loaded from landing records.

Each load projects its columns from landing, adds the post's UTC hour,
keeps distinct rows over the whole projection and, when a loaded table is
given, keeps only rows whose (key, hour) it does not hold yet.  So versions
within one load all stay, a later version of a loaded key in a loaded hour
is ignored, and re-running a load adds nothing.

"Hour" is always the hour the post was created in, even for users, places
and media: a dimension has a row per key per hour, never one per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.tiers import popularity_tier
from postlens.functions.time import hour_parts
from postlens.functions.values import placeholder_to_null
from postlens.operators.joins import new_rows_by_hour
from postlens.schemas import HOUR

DIM_POST_KEY = "tweet_id"
DIM_USER_KEY = "user_id"
DIM_PLACE_KEY = "place_id"
DIM_MEDIA_KEY = "media_id"


def distinct_by_hour(rows: DataFrame, key: str, hours_from: DataFrame, size: int = 500_000) -> DataFrame:
    """Distinct rows, grouped by hour in the same shuffle, so that a write by
    hour needs no other one.  An hour is spread by ``key`` over one more group
    for every ``size`` rows that it has in ``hours_from``."""
    groups = hours_from.groupBy(*HOUR).agg(F.ceil(F.count(F.lit(1)) / size).alias("_groups"))
    group = F.pmod(F.xxhash64(key), F.coalesce("_groups", F.lit(1)))
    return (rows.join(F.broadcast(groups), HOUR, "left").select(*rows.columns, group.alias("_group"))
            .repartition(*HOUR, "_group").distinct().drop("_group"))


def _guarded(rows: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    if existing is None:
        return rows.distinct()
    return distinct_by_hour(new_rows_by_hour(rows, existing, key), key, hours_from=rows)


def post_rows(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Post dimension columns of every landing row with an id; ``keep``
    names landing columns to carry along after them."""
    return landing.where(F.col("id").isNotNull()).select(
        F.col("id").alias("tweet_id"),
        "author_id",
        F.col("text").alias("tweet_text"),
        F.col("hashtags").alias("hashtags_list"),
        F.col("public_metrics_retweet_count").alias("retweet_count"),
        F.col("public_metrics_reply_count").alias("reply_count"),
        F.col("public_metrics_like_count").alias("like_count"),
        F.col("public_metrics_quote_count").alias("quote_count"),
        F.col("public_metrics_impression_count").alias("impression_count"),
        F.col("lang").alias("language"),
        F.col("created_at").alias("tweet_date"),
        F.col("reply_settings").alias("who_can_reply"),
        F.col("attachments_media_keys").alias("media_ids"),
        F.col("geo_place_id").alias("tweet_location"),
        F.col("edit_history_tweet_ids").alias("edit_history_ids"),
        *hour_parts(F.col("created_at")),
        *keep,
    )


def dim_post(landing: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Post dimension: one row per distinct post version per creation hour.
    batch_id and user fields play no part, so a re-delivered identical post
    adds nothing."""
    return _guarded(post_rows(landing), existing, DIM_POST_KEY)


def user_rows(landing: DataFrame, middle: int = 1000, high: int = 5000,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """User dimension columns of every landing row with a looked-up user;
    ``keep`` names landing columns to carry along after them."""
    followers = F.col("user_public_metrics_followers_count")
    return landing.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("user_username").alias("username"),
        F.col("user_name").alias("name"),
        F.col("user_description").alias("profile_description"),
        F.col("user_location").alias("location"),
        F.col("user_profile_image_url").alias("profile_image"),
        F.col("user_pinned_tweet_id").alias("pinned_tweet_id"),
        F.col("user_created_at").alias("profile_creation_date"),
        F.col("user_protected").alias("protected"),
        F.col("user_verified").alias("verified"),
        followers.alias("followers_count"),
        F.col("user_public_metrics_following_count").alias("following_count"),
        F.col("user_public_metrics_tweet_count").alias("tweet_count"),
        F.col("user_public_metrics_listed_count").alias("listed_count"),
        popularity_tier(followers, middle, high).alias("user_popularity"),
        *hour_parts(F.col("created_at")),
        *keep,
    )


def dim_user(landing: DataFrame, existing: DataFrame | None = None,
             middle: int = 1000, high: int = 5000) -> DataFrame:
    """User dimension: one row per distinct author snapshot per hour of the
    posts that carried it, with its popularity tier."""
    return _guarded(user_rows(landing, middle, high), existing, DIM_USER_KEY)


def dim_place(landing: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Place dimension: one row per looked-up place version per post hour.
    Placeholder texts count as null and a null place never enters."""
    p = {c: placeholder_to_null(F.col(c)) for c in (
        "place_id", "place_name", "place_full_name", "place_country",
        "place_country_code", "place_place_type")}
    rows = landing.select(
        p["place_id"].alias("place_id"),
        p["place_name"].alias("place_name"),
        p["place_full_name"].alias("place_fullname"),
        p["place_country"].alias("place_country"),
        p["place_country_code"].alias("place_country_code"),
        p["place_place_type"].alias("place_type"),
        *hour_parts(F.col("created_at")),
    ).where(F.col("place_id").isNotNull())
    return _guarded(rows, existing, DIM_PLACE_KEY)


def dim_media(landing: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Media dimension: one row per first-attachment media item per post
    hour; other keys of a post give no row.  Placeholders count as null."""
    rows = landing.select(
        placeholder_to_null(F.col("media_media_key")).alias("media_id"),
        placeholder_to_null(F.col("media_type")).alias("media_type"),
        *hour_parts(F.col("created_at")),
    ).where(F.col("media_id").isNotNull())
    return _guarded(rows, existing, DIM_MEDIA_KEY)


DIMENSIONS = {
    "dim_post": (dim_post, DIM_POST_KEY),
    "dim_user": (dim_user, DIM_USER_KEY),
    "dim_place": (dim_place, DIM_PLACE_KEY),
    "dim_media": (dim_media, DIM_MEDIA_KEY),
}
