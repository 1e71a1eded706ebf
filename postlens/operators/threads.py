"""Reply threads: the root of every post's reply chain and its depth.

Chains are resolved by pointer jumping: each pass replaces a post's known
ancestor by that ancestor's known ancestor and adds the distances, so a chain
of length n resolves in about log2(n) passes, each one equi-join on the
ancestor id.  Posts whose root is known leave the passes.  The state is
checkpointed to the shared folder after every pass, which cuts the growing
lineage and lets a lost executor recompute only the last pass.  Adaptive
execution splits the partition of an ancestor shared by very many posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _numbered(post_id: str) -> Column:
    """An id that sorts as a decimal number."""
    return F.struct(F.col(post_id).try_cast("decimal(38,0)").alias("number"), F.col(post_id).alias("id"))


def reply_parents(landing: DataFrame) -> DataFrame:
    """One row per landed post id with its parent: the id of the first
    'replied_to' reference of any of its rows, if that is itself a landed post.
    The smallest such id counts when rows disagree."""
    replies = F.filter("referenced_tweets", lambda r: r["type"] == F.lit("replied_to"))
    first = F.try_element_at(replies, F.lit(1))["id"]
    named = landing.where(F.col("id").isNotNull()).select("id", first.alias("parent")).distinct()
    landed = named.select(F.col("id").alias("parent")).distinct().withColumn("landed", F.lit(True))
    return (named.join(landed, "parent", "left")
            .groupBy("id").agg(F.min(F.when(F.col("landed"), _numbered("parent")))["id"].alias("parent")))


def follow_parents(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The root and depth of every post that has a root, and the ``id`` of the
    others: those on a loop or leading into one."""
    done = parents.where(F.col("parent").isNull()).select(
        "id", F.col("id").alias("root_id"), F.lit(0).cast("long").alias("depth"))
    # anc is the furthest ancestor known so far and d its distance.
    waiting = parents.where(F.col("parent").isNotNull()).select(
        "id", F.col("parent").alias("anc"), F.lit(1).cast("long").alias("d"))
    left = waiting.count()
    while left:
        above = done.select(F.col("id").alias("anc"), "root_id", F.col("depth").alias("d2"),
                            F.lit(None).cast("string").alias("anc2")).unionByName(
            waiting.select(F.col("id").alias("anc"), F.lit(None).cast("string").alias("root_id"),
                           F.col("d").alias("d2"), F.col("anc").alias("anc2")))
        jumped = waiting.join(above, "anc").select(
            "id", "root_id", F.col("anc2").alias("anc"), (F.col("d") + F.col("d2")).alias("d")).checkpoint()
        done = done.unionByName(jumped.where(F.col("root_id").isNotNull())
                                .select("id", "root_id", F.col("d").alias("depth")))
        waiting = jumped.where(F.col("root_id").isNull()).select("id", "anc", "d")
        before, left = left, waiting.count()
        # A pass reaches twice as far as the one before: if it ends no chain,
        # none of those left has an end.
        if left == before:
            break
    return done, waiting.select("id")


def loop_heads(parents: DataFrame) -> DataFrame:
    """The smallest id on each loop, where every post leads into a loop.  After
    as many jumps as there are posts, every pointer lies on a loop, and the
    smallest id that a post on a loop has met is the loop's."""
    cur = parents.select("id", F.col("parent").alias("nxt"),
                         F.least(_numbered("id"), _numbered("parent")).alias("m")).checkpoint()
    for _ in range(cur.count().bit_length() + 1):
        above = cur.select(F.col("id").alias("nxt"), F.col("nxt").alias("nxt2"), F.col("m").alias("m2"))
        cur = cur.join(above, "nxt").select(
            "id", F.col("nxt2").alias("nxt"), F.least("m", "m2").alias("m")).checkpoint()
    on_loop = cur.select(F.col("nxt").alias("id")).distinct()
    return cur.join(on_loop, "id", "left_semi").select(F.col("m.id").alias("id")).distinct()


def reply_threads(landing: DataFrame) -> DataFrame:
    """Per distinct landed post: root_id of its reply chain and depth, the
    number of steps to it (0 for a root).  If parents form a loop, the smallest
    id on it (as a number) is the root of all posts on or leading into it."""
    parents = reply_parents(landing).checkpoint()
    threads, endless = follow_parents(parents)
    if not endless.isEmpty():
        looped = parents.join(endless, "id", "left_semi").checkpoint()
        heads = loop_heads(looped).withColumn("head", F.lit(True))
        # Cut where it starts, a loop is a chain like any other.
        cut = looped.join(heads, "id", "left").select("id", F.when(F.col("head").isNull(), F.col("parent")).alias("parent"))
        threads = threads.unionByName(follow_parents(cut.checkpoint())[0])
    return threads.select("id", "root_id", F.col("depth").cast("int").alias("depth"))
