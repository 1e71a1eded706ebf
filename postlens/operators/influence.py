"""Influence of accounts by the attention they draw: PageRank over replies and
mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attention_links(landing: DataFrame) -> DataFrame:
    """Distinct links ``src`` -> ``dst`` from an author to every other account
    it replies to or mentions."""
    mentioned = F.transform("entities_mentions", lambda m: m["id"])
    targets = F.concat(F.array("in_reply_to_user_id"), F.coalesce(mentioned, F.array().cast("array<string>")))
    links = landing.select(F.col("author_id").alias("src"), F.explode(F.array_distinct(targets)).alias("dst"))
    # Comparing with a null isn't true, so links without either end go too.
    return links.where(F.col("src") != F.col("dst")).distinct()


def account_influence(landing: DataFrame, damping: float = 0.85, tolerance: float = 4e-4,
                      steps: int = 4) -> DataFrame:
    """PageRank ``score`` and number of accounts linking to it (``linked_by``)
    for every account with a link.  Scores add up to 1.

    A score is proportional to the attention that reaches the account over
    chains of links: 1 of its own plus, for every account linking to it, that
    account's attention times ``damping``, split over its links.  (Accounts
    without links of their own spread theirs over all alike, which changes only
    the common factor.)  Every step adds the chains that are one link longer.
    As everyone starts with 1, no sum lacks a larger share than the largest
    last addition; the steps end once that is below ``tolerance``.

    A step is one equi-join and one aggregation by account; every ``steps`` of
    them are stored in the shared folder, which keeps the lineage short.
    """
    links = attention_links(landing).checkpoint()
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("links"))
    shares = links.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("links")).alias("share")).checkpoint()

    newest = links.select(F.explode(F.array("src", "dst")).alias("account_id")).distinct().withColumn(
        "attention", F.lit(1.0)).checkpoint()
    received = newest
    while newest.where(F.col("attention") > tolerance).limit(1).count():
        stored = None
        for step in range(1, steps + 1):
            newest = (newest.join(shares, newest["account_id"] == shares["src"])
                      .groupBy(F.col("dst").alias("account_id"))
                      .agg(F.sum(F.col("attention") * F.col("share")).alias("attention")))
            added = newest.withColumn("step", F.lit(step))
            stored = added if stored is None else stored.union(added)
        stored = stored.checkpoint()
        received = received.union(stored.drop("step"))
        newest = stored.where(F.col("step") == steps).drop("step")
    totals = received.groupBy("account_id").agg(F.sum("attention").alias("attention"))
    linked_by = links.groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("linked_by"))
    return totals.join(linked_by, "account_id", "left").select(
        "account_id", (F.col("attention") / totals.select(F.sum("attention")).scalar()).alias("score"),
        F.coalesce("linked_by", F.lit(0)).cast("long").alias("linked_by"))
