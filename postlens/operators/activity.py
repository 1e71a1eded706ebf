"""How accounts post and how posts fare over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.time import poll_round_start
from postlens.operators.analytics import user_profile_history, utc_day

HOUR_MICROS = 3_600_000_000


def posts_with_profiles(landing: DataFrame) -> DataFrame:
    """Each post with its author's profile as of the batch that first delivered it.

    Posts are reduced to the batches in which an author appears, and only these
    are lined up with the author's profile versions: an account has one row per
    batch there, however much it posts.
    """
    first = F.min(F.struct("batch_id", "author_id"))
    posts = (landing.where(F.col("id").isNotNull()).groupBy("id", "batch_id").agg(F.max("author_id").alias("author_id"))
             .groupBy("id").agg(first.alias("first")).select("id", "first.*"))
    profile = F.struct("version", "username", "verified", "user_popularity")
    versions = user_profile_history(landing).select(
        F.col("user_id").alias("author_id"), F.col("from_batch").alias("batch_id"), profile.alias("profile"))
    wanted = posts.where(F.col("author_id").isNotNull()).select("author_id", "batch_id").distinct()
    # A version that starts in a batch holds in it; nulls mark the batches to fill.
    so_far = Window.partitionBy("author_id").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, 0)
    held = (wanted.withColumns({"profile": F.lit(None).cast(versions.schema["profile"].dataType), "wanted": F.lit(True)})
            .unionByName(versions.withColumn("wanted", F.lit(False)))
            .withColumn("profile", F.last("profile", ignorenulls=True).over(so_far)).where("wanted").drop("wanted"))
    return posts.join(held, ["author_id", "batch_id"], "left").select("id", "batch_id", "author_id", "profile.*")


def posting_sessions(landing: DataFrame, minutes: int = 30) -> DataFrame:
    """Each author's sittings: runs of posts with pauses under ``minutes`` between them.

    Posts are first joined into sessions within each UTC day, then the few
    sessions of an author across days, so no account's posts meet in one task.
    """
    posts = (landing.where(F.col("author_id").isNotNull() & F.col("id").isNotNull())
             .groupBy("author_id", "id").agg(F.min("created_at").alias("created_at")))
    # Session windows that only touch are joined, so they end just before a full pause.
    gap = f"{minutes * 60_000_000 - 1} microseconds"
    daily = (posts.groupBy("author_id", utc_day().alias("day"), F.session_window("created_at", gap))
             .agg(F.min("created_at").alias("start"), F.max("created_at").alias("end"), F.count(F.lit(1)).alias("posts")))
    in_order = Window.partitionBy("author_id").orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    return (daily.withColumn("begins", (F.coalesce(pause, F.lit(0)) >= minutes * 60_000_000).cast("int"))
            .withColumn("session", F.sum("begins").over(in_order))
            .groupBy("author_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("posts").alias("posts"))
            .drop("session"))


def likes_by_age(landing: DataFrame) -> DataFrame:
    """The likes of each post at every whole hour of its age that lies between
    two of its deliveries, at an even rate between them."""
    by_batch = landing.where(F.col("id").isNotNull()).groupBy("id", "batch_id").agg(
        F.max("public_metrics_like_count").alias("likes"), F.min("created_at").alias("created_at"))
    post, in_order = Window.partitionBy("id"), Window.partitionBy("id").orderBy("batch_id")
    age = F.unix_micros(poll_round_start(F.col("batch_id"))) - F.unix_micros("created_at")
    delivered = (by_batch.withColumn("created_at", F.min("created_at").over(post)).where(F.col("likes").isNotNull())
                 .select("id", "batch_id", "likes", age.alias("age")))
    spans = delivered.select("id", "likes", "age", F.lead("likes").over(in_order).alias("next_likes"),
                             F.lead("age").over(in_order).alias("next_age"), F.lead("age", 2).over(in_order).isNull().alias("last"))

    def hours(micros: Column) -> Column:
        return F.floor(micros / HOUR_MICROS)

    # An hour at which a delivery was made belongs to the span it begins, or to the last one.
    first, until = F.greatest(-hours(-F.col("age")), F.lit(0)), hours(F.col("next_age") - (~F.col("last")).cast("int"))
    gained, past = F.col("next_likes") - F.col("likes"), F.col("age_hours") * HOUR_MICROS - F.col("age")
    return (spans.where(F.col("next_age").isNotNull()).withColumns({"first": first, "until": until})
            .where("first <= until").withColumn("age_hours", F.explode(F.sequence("first", "until")))
            .select("id", F.col("age_hours").cast("int").alias("age_hours"),
                    (F.col("likes") + gained.cast("double") * past / (F.col("next_age") - F.col("age"))).alias("likes")))
