"""The five dashboard insights.  All read dimensions, not facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import weekday_name, weekday_number
from postlens.functions.values import placeholder_to_null
from postlens.operators.basic import top_k


def explode_hashtags(posts: DataFrame, column: str = "hashtags_list") -> DataFrame:
    """One row per hashtag occurrence (repeats within a post included)."""
    return posts.select(F.explode(column).alias("hashtag"))


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent hashtags over post-dimension rows: every element of
    every row counts, case-sensitive; ties by hashtag ascending."""
    tags = explode_hashtags(posts)
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "count", "hashtag", k)


def top_users(users: DataFrame, k: int = 10) -> DataFrame:
    """Highest follower count ever seen per username (not per id)."""
    best = (users.where(F.col("username").isNotNull())
            .groupBy("username").agg(F.max("followers_count").alias("followers_count"))
            .where(F.col("followers_count").isNotNull()))
    return top_k(best, "followers_count", "username", k)


def posts_by_weekday(posts: DataFrame) -> DataFrame:
    """Post-dimension rows per UTC day of the week, Monday (1) to Sunday (7);
    days without rows are absent."""
    dated = posts.where(F.col("tweet_date").isNotNull())
    return (dated.groupBy(weekday_number(F.col("tweet_date")).alias("day_no"),
                          weekday_name(F.col("tweet_date")).alias("week_day"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("day_no"))


def media_type_counts(media: DataFrame) -> DataFrame:
    """Media-dimension rows per type; null and placeholder types dropped."""
    typed = media.select(placeholder_to_null(F.col("media_type")).alias("media_type"))
    return (typed.where(F.col("media_type").isNotNull())
            .groupBy("media_type").agg(F.count(F.lit(1)).alias("count")))


def popularity_counts(users: DataFrame) -> DataFrame:
    """User-dimension rows per popularity tier."""
    tiers = users.select(placeholder_to_null(F.col("user_popularity")).alias("user_popularity"))
    return (tiers.where(F.col("user_popularity").isNotNull())
            .groupBy("user_popularity").agg(F.count(F.lit(1)).alias("count")))
