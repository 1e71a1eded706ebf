"""Approximate versions of counts and rankings, for warehouses too large for
exact distinct counts.

Distinct counts use HyperLogLog sketches (DataSketches, lgK = 12): about
1.6% relative standard error once a group is large, and exact counting of
small groups, whose sketches still hold the hashed items themselves.
Sketches are mergeable, so partial aggregation ships one small sketch per
group per task and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import is_weekend
from postlens.operators.analytics import utc_day
from postlens.operators.basic import top_k
from postlens.operators.facts import TOTALS_MEASURES

LG_K = 12


def approx_distinct(column: Column | str, lg_k: int = LG_K) -> Column:
    """Approximate number of distinct non-null values, as a double; 0 for
    none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("double")


def fact_totals_approx(posts: DataFrame, users: DataFrame, media: DataFrame,
                       places: DataFrame, weekend_days: tuple[int, ...] = (6, 7)) -> DataFrame:
    """The eleven totals with approximate distinct counts.  A key counts in
    a measure when any of its rows satisfies the predicate, which a distinct
    count of ``when(predicate, key)`` gives directly."""
    weekend = is_weekend(F.col("tweet_date"), weekend_days)
    authors = posts.select(F.col("author_id").alias("user_id")).distinct()
    keys = posts.select(F.explode("media_ids").alias("media_id")).distinct()
    locations = posts.select(F.col("tweet_location").alias("place_id")).distinct()
    u = users.join(authors, "user_id", "left_semi")
    m = media.join(keys, "media_id", "left_semi")
    p = places.join(locations, "place_id", "left_semi")

    def when(pred, key):
        return approx_distinct(F.when(pred, F.col(key)))

    parts = [
        posts.agg(when(weekend, "tweet_id").alias("count_weekend_tweets"),
                  when(~weekend, "tweet_id").alias("count_week_tweets"),
                  when(F.col("who_can_reply") != "everyone", "tweet_id").alias("limited_reply_tweet_count")),
        u.agg(when(F.col("verified"), "user_id").alias("verified_user_count"),
              when(F.col("protected"), "user_id").alias("protected_user_count"),
              when(F.col("user_popularity") == "High", "user_id").alias("high_popularity_user_count"),
              when(F.col("user_popularity") == "Middle", "user_id").alias("middle_popularity_user_count"),
              when(F.col("user_popularity") == "Low", "user_id").alias("low_popularity_user_count")),
        m.agg(when(F.col("media_type") == "photo", "media_id").alias("photo_media_count"),
              when(F.col("media_type") == "video", "media_id").alias("video_media_count")),
        p.agg(when(F.col("place_type") == "city", "place_id").alias("city_count")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # Four one-row results, each holding its own measures, become one row.
    return rows.agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in TOTALS_MEASURES])


def hashtag_reach_approx(landing: DataFrame) -> DataFrame:
    """Per hashtag, approximate distinct authors and posts carrying it."""
    tagged = landing.select("id", "author_id", F.explode("hashtags").alias("hashtag"))
    return tagged.groupBy("hashtag").agg(
        approx_distinct("author_id").alias("authors"), approx_distinct("id").alias("posts"))


def top_hashtags_approx(posts: DataFrame, k: int = 10, tracked: int = 100000, groups: int = 32) -> DataFrame:
    """Approximate top-``k`` hashtags by occurrence with frequent-items
    sketches that track at most ``tracked`` hashtags per task.

    Hashtags are dealt into ``groups`` by their hash, each with its own sketch.
    So the sketches of all tasks merge in many tasks, and as every hashtag is
    in one group only, the overall top ``k`` is among the groups' top ``k``."""
    tags = posts.select(F.explode("hashtags_list").alias("hashtag"))
    top = tags.groupBy(F.pmod(F.xxhash64("hashtag"), F.lit(groups)).alias("group")).agg(
        F.expr(f"approx_top_k(hashtag, {k}, {max(k, tracked // groups)})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("count"))
    return top_k(items, "count", "hashtag", k)


def daily_active_authors_approx(landing: DataFrame) -> DataFrame:
    """Per UTC day, approximate distinct authors."""
    return landing.groupBy(utc_day().alias("day")).agg(approx_distinct("author_id").alias("authors"))


def engagement_quantiles_approx(landing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per language, posts and approximate median and 90th percentile of
    each post's peak likes; rank error at most 1/``accuracy`` of the group."""
    likes = (landing.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.max("public_metrics_like_count").alias("likes"))
             .where(F.col("likes").isNotNull()))
    langs = landing.where(F.col("id").isNotNull()).select("id", "lang").distinct()
    joined = langs.join(likes, "id")
    q = F.percentile_approx("likes", [0.5, 0.9], accuracy)
    return joined.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "lang", "posts", F.col("q")[0].cast("long").alias("p50_likes"),
        F.col("q")[1].cast("long").alias("p90_likes"))
