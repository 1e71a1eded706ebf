"""Reports over landing records: hashtags, engagement, volume, deliveries,
accounts, places, languages, mentions, references, edits, conversations.

Per-post figures are first reduced to one row per post id (a shuffle on
the id, which no hot author or hashtag can skew), and only then grouped by a
possibly hot key, where partial aggregation keeps one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import extract_hashtags
from postlens.functions.tiers import TIERS, popularity_tier
from postlens.functions.time import poll_round_start
from postlens.functions.values import placeholder_to_null
from postlens.operators.basic import top_k_per_group
from postlens.operators.dimensions import user_rows
from postlens.schemas import HOUR

COUNTERS = {
    "likes": "public_metrics_like_count",
    "retweets": "public_metrics_retweet_count",
    "replies": "public_metrics_reply_count",
    "quotes": "public_metrics_quote_count",
    "impressions": "public_metrics_impression_count",
}


def utc_day(ts: str = "created_at"):
    return F.to_date(F.col(ts))


def post_peaks(landing: DataFrame, names=tuple(COUNTERS)) -> DataFrame:
    """One row per post id with each counter at its largest value over the
    post's rows (0 when all are null)."""
    return landing.where(F.col("id").isNotNull()).groupBy("id").agg(*[
        F.coalesce(F.max(COUNTERS[n]), F.lit(0)).cast("long").alias(n) for n in names
    ])


def post_hashtags(landing: DataFrame) -> DataFrame:
    """Distinct (id, hashtag) pairs over all rows of each post."""
    return (landing.where(F.col("id").isNotNull())
            .select("id", F.explode("hashtags").alias("hashtag")).distinct())


def trending_hashtags_daily(landing: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` hashtags carried by the most distinct posts,
    ties by hashtag ascending."""
    pairs = (landing.where(F.col("id").isNotNull())
             .select(utc_day().alias("day"), "id", F.explode("hashtags").alias("hashtag"))
             .distinct())
    counts = pairs.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k_per_group(counts, ["day"], [F.col("posts").desc(), F.col("hashtag")], k)
    return ranked.select("day", "rank", "hashtag", "posts")


def engagement_by_hashtag(landing: DataFrame) -> DataFrame:
    """Per hashtag: distinct posts carrying it and the sums of their peak
    counters."""
    peaks = post_peaks(landing)
    joined = post_hashtags(landing).join(peaks, "id")
    return joined.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.sum(n).cast("long").alias(n) for n in COUNTERS],
    )


def user_engagement_totals(landing: DataFrame) -> DataFrame:
    """Per author: distinct posts, sums of their peak likes, retweets and
    impressions, and the latest creation time."""
    peaks = post_peaks(landing, ("likes", "retweets", "impressions"))
    authored = (landing.where(F.col("author_id").isNotNull() & F.col("id").isNotNull())
                .groupBy("author_id", "id").agg(F.max("created_at").alias("created_at")))
    joined = authored.join(peaks, "id")
    return joined.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("retweets").cast("long").alias("retweets"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.max("created_at").alias("last_post_at"),
    )


def posts_per_hour(landing: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per creation hour: delivered rows, distinct posts, and rows whose poll
    round started more than an hour after the post was created."""
    delay = (F.unix_micros(poll_round_start(F.col("batch_id")))
             - F.unix_micros(F.col("created_at")))
    late = F.when(delay > late_after_seconds * 1_000_000, 1).otherwise(0)
    return landing.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("posts"),
        F.sum(late).cast("long").alias("late_rows"),
    )


def redelivered_posts(landing: DataFrame) -> DataFrame:
    """Posts delivered more than once: deliveries, distinct counter
    versions (null equal to null) and the batches they span."""
    version = F.struct(*[F.col(c) for c in COUNTERS.values()])
    return (landing.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(version).alias("versions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    ).where(F.col("deliveries") > 1))


def user_tier_changes(landing: DataFrame, middle: int = 1000, high: int = 5000) -> DataFrame:
    """Users whose snapshots fall in more than one popularity tier."""
    followers = F.col("user_public_metrics_followers_count")
    users = landing.where(F.col("user_id").isNotNull()).select(
        "user_id", followers.alias("followers"),
        popularity_tier(followers, middle, high).alias("tier"))
    per_user = users.groupBy("user_id").agg(
        F.collect_set("tier").alias("seen"),
        F.min("followers").alias("min_followers"),
        F.max("followers").alias("max_followers"),
    ).where(F.size("seen") >= 2)
    ordered = F.filter(F.array(*[F.lit(t) for t in TIERS]), lambda t: F.array_contains(F.col("seen"), t))
    return per_user.select("user_id", ordered.alias("tiers"), "min_followers", "max_followers")


def posts_by_country(landing: DataFrame) -> DataFrame:
    """Per country of the looked-up place: distinct posts and places."""
    rows = landing.select(
        placeholder_to_null(F.col("place_country")).alias("place_country"),
        "id", placeholder_to_null(F.col("place_id")).alias("place_id"),
    ).where(F.col("place_country").isNotNull())
    posts = rows.select("place_country", "id").distinct().groupBy("place_country").agg(
        F.count("id").alias("posts"))
    places = rows.select("place_country", "place_id").distinct().groupBy("place_country").agg(
        F.count("place_id").alias("places"))
    return posts.join(places, "place_country")


def language_mix(landing: DataFrame) -> DataFrame:
    """Distinct posts per language code, null as its own group."""
    return landing.groupBy("lang").agg(F.count_distinct("id").alias("posts"))


def mention_counts(landing: DataFrame) -> DataFrame:
    """Per mentioned username, the distinct posts mentioning it."""
    mentioned = landing.select("id", F.explode("entities_mentions").alias("m")).select(
        "id", F.col("m")["username"].alias("username"))
    pairs = mentioned.where(F.col("username").isNotNull() & F.col("id").isNotNull()).distinct()
    return pairs.groupBy("username").agg(F.count(F.lit(1)).alias("posts"))


def reference_counts(landing: DataFrame) -> DataFrame:
    """Per referenced post and reference type, the distinct referring posts."""
    refs = landing.select("id", F.explode("referenced_tweets").alias("r")).select(
        F.col("r")["id"].alias("referenced_id"), F.col("r")["type"].alias("type"), "id")
    pairs = refs.where(F.col("referenced_id").isNotNull() & F.col("type").isNotNull()
                       & F.col("id").isNotNull()).distinct()
    return pairs.groupBy("referenced_id", "type").agg(F.count(F.lit(1)).alias("posts"))


def edited_posts(landing: DataFrame) -> DataFrame:
    """Posts with an edit history of more than one id: its length and first
    id.  Per post the longest history wins; between equally long ones, the
    one whose first id is the smallest number."""
    hist = F.col("edit_history_tweet_ids")
    first = F.try_element_at(hist, F.lit(1)).try_cast("decimal(38,0)")
    rank = F.struct(F.size(hist).alias("n"), (-first).alias("first"))
    longest = (landing.where(hist.isNotNull() & F.col("id").isNotNull())
               .groupBy("id").agg(F.max_by(hist, rank).alias("hist")))
    return longest.where(F.size("hist") > 1).select(
        "id", F.size("hist").cast("int").alias("versions"),
        F.col("hist")[0].alias("original_id"))


def conversation_sizes(landing: DataFrame) -> DataFrame:
    """Conversations with at least two distinct posts: posts, distinct
    authors and time span."""
    rows = landing.where(F.col("conversation_id").isNotNull())
    posts = rows.groupBy("conversation_id", "id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    ).groupBy("conversation_id").agg(
        F.count("id").alias("posts"), F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ).where(F.col("posts") >= 2)
    authors = (rows.where(F.col("author_id").isNotNull())
               .select("conversation_id", "author_id").distinct()
               .groupBy("conversation_id").agg(F.count(F.lit(1)).alias("authors")))
    joined = posts.join(authors, "conversation_id", "left")
    return joined.select("conversation_id", "posts",
                         F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
                         "first_at", "last_at")


def hashtag_check(landing: DataFrame) -> DataFrame:
    """Rows whose stored hashtags are null or differ, as an ordered list,
    from the extraction rule applied to the text; one row per (id, stored)."""
    extracted = extract_hashtags(F.coalesce(F.col("text"), F.lit("")))
    rows = landing.select("id", F.col("hashtags").alias("stored"), extracted.alias("extracted"))
    bad = rows.where(F.col("stored").isNull() | ~F.col("stored").eqNullSafe(F.col("extracted")))
    return bad.groupBy("id", "stored").agg(F.min("extracted").alias("extracted"))


def author_daily_activity(landing: DataFrame) -> DataFrame:
    """Per author and UTC day of creation: distinct posts, and the sums of
    their peak likes and impressions.  Posts are reduced to one row each
    before the author grouping, so the hot account costs one partial row
    per task."""
    peaks = post_peaks(landing, ("likes", "impressions"))
    authored = (landing.where(F.col("author_id").isNotNull() & F.col("id").isNotNull())
                .select("author_id", "id", utc_day().alias("day")).distinct())
    return authored.join(peaks, "id").groupBy("author_id", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("impressions").cast("long").alias("impressions"),
    )


def username_changes(landing: DataFrame) -> DataFrame:
    """Accounts seen under more than one username: how many names, the
    name on their earliest and on their latest post, and when those posts
    were created.  Names are compared exactly; rows without a username are
    ignored.  Built from per-account minima and maxima only, so no account's
    rows are gathered in one place."""
    named = landing.where(F.col("user_id").isNotNull() & F.col("user_username").isNotNull())
    order = F.struct(F.col("created_at"), F.col("user_username"))
    per_user = named.groupBy("user_id").agg(
        F.count_distinct("user_username").alias("names"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    ).where(F.col("names") > 1)
    return per_user.select(
        "user_id", "names",
        F.col("first.user_username").alias("first_username"),
        F.col("last.user_username").alias("last_username"),
        F.col("first.created_at").alias("first_seen"),
        F.col("last.created_at").alias("last_seen"),
    )


def media_reuse(landing: DataFrame) -> DataFrame:
    """Media keys attached to more than one distinct post, with the number
    of posts and whether the key is a known media item (the looked-up first
    attachment of some post).  The (key, post) pairs are deduplicated
    before counting; the join then has one row per key on either side."""
    pairs = (landing.where(F.col("id").isNotNull())
             .select(F.explode("attachments_media_keys").alias("media_key"), "id")
             .where(F.col("media_key").isNotNull()).distinct())
    shared = pairs.groupBy("media_key").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") > 1)
    known = (landing.select(placeholder_to_null(F.col("media_media_key")).alias("media_key"))
             .where(F.col("media_key").isNotNull()).distinct().withColumn("known", F.lit(True)))
    joined = shared.join(known, "media_key", "left")
    return joined.select("media_key", "posts", F.coalesce("known", F.lit(False)).alias("known"))


def hashtag_first_seen(landing: DataFrame) -> DataFrame:
    """Per hashtag (case-sensitive): when it first appeared (the earliest
    creation time of a post carrying it, and that UTC hour), that post's id
    (the smallest id on a tie), and the distinct posts carrying it.  Pairs
    of (hashtag, post) are reduced first; the grouping by hashtag is then a
    partial aggregation, so a hot hashtag costs one row per task."""
    pairs = (landing.where(F.col("id").isNotNull())
             .select(F.explode("hashtags").alias("hashtag"), "id", "created_at")
             .groupBy("hashtag", "id").agg(F.min("created_at").alias("created_at")))
    first = F.min(F.struct("created_at", "id"))
    per_tag = pairs.groupBy("hashtag").agg(first.alias("f"), F.count(F.lit(1)).alias("posts"))
    return per_tag.select(
        "hashtag", F.col("f.created_at").alias("first_at"),
        F.date_trunc("hour", F.col("f.created_at")).alias("first_hour"),
        F.col("f.id").alias("first_post_id"), "posts")


def user_profile_history(landing: DataFrame) -> DataFrame:
    """Each account's profile as numbered versions with the delivery batches
    they held: from ``from_batch`` up to, but not including, ``until_batch``
    (null for the current version).

    Rows of an account within a batch are first merged, taking the largest
    known value of each field, so an account costs one row per batch however
    much it posts.  A profile that returns to an earlier state is a new version.
    """
    profile = ["username", "name", "profile_description", "location", "protected", "verified"]
    merged = (user_rows(landing, keep=("batch_id",)).groupBy("user_id", "batch_id")
              .agg(*[F.max(c).alias(c) for c in profile], F.max("followers_count").alias("followers")))
    state = merged.select("user_id", "batch_id", F.struct(
        *profile, popularity_tier(F.coalesce("followers", F.lit(0))).alias("user_popularity")).alias("profile"))
    by_batch = Window.partitionBy("user_id").orderBy("batch_id")
    changes = (state.withColumn("before", F.lag("profile").over(by_batch))
               .where(~F.col("profile").eqNullSafe(F.col("before"))))
    return changes.select(
        "user_id", F.row_number().over(by_batch).alias("version"), "profile.*",
        F.col("batch_id").alias("from_batch"), F.lead("batch_id").over(by_batch).alias("until_batch"))
