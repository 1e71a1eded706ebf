"""Hashtags over posts: which are used together, and when one was suddenly popular."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
BURST = "array<struct<start:long,hours:long,posts:long,strength:double>>"


def tagged_posts(landing: DataFrame) -> DataFrame:
    """One row per post that carries hashtags: ``id``, ``created_at`` and the
    distinct ``hashtags`` of all its rows."""
    tags = F.array_compact(F.array_distinct(F.flatten(F.collect_set("hashtags"))))
    return (landing.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min("created_at").alias("created_at"), tags.alias("hashtags")).where(F.size("hashtags") > 0))


def hashtag_rules(landing: DataFrame, least_posts: int = 3, one_in: int = 1000) -> DataFrame:
    """Rules between hashtags that are often used together.

    A set counts if at least ``least_posts`` posts and one in ``one_in`` of all
    posts with hashtags carry all of it.  For each hashtag of a set, a row tells
    how strongly the others suggest it.  Hashtags that are too rare by
    themselves never enter a set, which bounds how many are compared.
    """
    posts = tagged_posts(landing).select("hashtags").checkpoint()
    total = posts.count()
    least = max(least_posts, -(-total // one_in))
    # Half a post less, so that rounding can't raise the limit.
    growth = FPGrowth(itemsCol="hashtags", minSupport=min((least - 0.5) / max(total, 1), 1.0))
    sets = (growth.fit(posts).freqItemsets.where(F.col("freq") >= least)
            .select(F.array_sort("items").alias("tags"), F.col("freq").alias("posts")).checkpoint())
    rules = (sets.where(F.size("tags") > 1).withColumn("suggested", F.explode("tags"))
             .select(F.array_remove("tags", F.col("suggested")).alias("given"), "suggested", "posts"))
    given = sets.select(F.col("tags").alias("given"), F.col("posts").alias("given_posts"))
    alone = sets.where(F.size("tags") == 1).select(F.col("tags")[0].alias("suggested"), F.col("posts").alias("own_posts"))
    confidence = F.col("posts") / F.col("given_posts")
    return rules.join(given, "given").join(alone, "suggested").select(
        "given", "suggested", "posts", confidence.alias("confidence"),
        (confidence / (F.col("own_posts") / F.lit(total))).alias("lift"))


def find_bursts(uses: list[dict], total: int, posts: int, entry_cost: float = 3.0) -> list[dict]:
    """The burst runs of one hashtag in the cheapest sequence of states.

    ``uses`` lists the hours with the hashtag in order: ``hour``, ``posts`` with it,
    ``tagged`` posts in that hour and ``before`` it.  Of ``posts`` tagged posts in
    all, ``total`` carry it.  Hours without the hashtag only ever cost a burst, so
    they are passed over by their sum.
    """
    if 2 * total >= posts:
        return []
    share = total / posts
    unused = math.log1p(-2 * share) - math.log1p(-share)
    # What being in a burst saves so far, and the runs that save it: when calm, and when in a burst.
    calm, calm_runs, burst, run, runs = 0.0, None, -math.inf, None, None
    passed = 0
    for use in uses:
        gap = (use["before"] - passed) * unused
        gain = use["posts"] * math.log(2) + (use["tagged"] - use["posts"]) * unused
        if burst + gap > calm - entry_cost:
            burst += gap + gain
            run = (run[0], use["hour"], run[2] + use["posts"], run[3] + gap + gain)
        else:
            burst, runs = calm - entry_cost + gain, calm_runs
            run = (use["hour"], use["hour"], use["posts"], gain)
        if burst > calm:
            calm, calm_runs = burst, (run, runs)
        passed = use["before"] + use["tagged"]
    found = []
    while calm_runs:
        (start, end, count, strength), calm_runs = calm_runs
        found.append({"start": start, "hours": end - start + 1, "posts": count, "strength": strength})
    return found[::-1]


def hashtag_bursts(landing: DataFrame) -> DataFrame:
    """When each hashtag was used far more than usual.

    In every hour a hashtag is either calm, at its overall share of tagged posts,
    or in a burst, at twice that share.  The likeliest sequence of states counts,
    where entering a burst has a fixed cost.  A hashtag needs one row per hour at most.
    """
    hour = F.floor(F.unix_seconds("created_at") / HOUR_SECONDS)
    posts = tagged_posts(landing).select(hour.alias("hour"), "hashtags").checkpoint()
    # One row per hour, so one task can add them up.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = posts.groupBy("hour").agg(F.count(F.lit(1)).alias("tagged")).withColumn(
        "before", F.coalesce(F.sum("tagged").over(before), F.lit(0)))
    uses = (posts.select("hour", F.explode("hashtags").alias("hashtag")).groupBy("hashtag", "hour")
            .agg(F.count(F.lit(1)).alias("posts")).join(hours, "hour"))
    per_tag = uses.groupBy("hashtag").agg(
        F.sum("posts").alias("total"), F.array_sort(F.collect_list(F.struct("hour", "posts", "tagged", "before"))).alias("uses"))
    in_all = posts.count()

    # Spark reads the kind of function from the hints.
    def bursts(uses: pa.Array, totals: pa.Array) -> pa.Array:
        found = [find_bursts(u, n, in_all) for u, n in zip(uses.to_pylist(), totals.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("hours", pa.int64()), ("posts", pa.int64()),
                                                   ("strength", pa.float64())])))

    found = per_tag.select("hashtag", F.inline(F.arrow_udf(bursts, BURST)("uses", "total")))
    return found.select("hashtag", F.timestamp_seconds(F.col("start") * HOUR_SECONDS).alias("burst_start"),
                        "hours", "posts", "strength")
