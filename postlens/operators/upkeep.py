"""Upkeep of stored landing records: repairs of older rows and the removal of
accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import extract_hashtags
from postlens.functions.values import default_empty, placeholder_to_null
from postlens.operators import facts
from postlens.operators.dimensions import DIMENSIONS
from postlens.schemas import HOUR, STRING_MAP
from postlens.session import run_dir
from postlens.sources.catalog import Warehouse, new_run_id
from postlens.sources.landing import read_landing, write_landing

# Columns in which an older ingest stored the text 'NaN' or 'null' for a missing value.
LOOKED_UP_TEXTS = (
    "media_media_key", "media_type", "place_name", "place_place_type", "place_id", "place_country_code",
    "place_full_name", "place_country", "place_geo_type", "place_geo_bbox",
)


def repair_landing(landing: DataFrame) -> DataFrame:
    """Every landing row in the form that the ingest writes today.

    Placeholder texts of looked-up media and places become null.  Missing
    hashtags are taken from the text, other missing lists become empty; lists
    that are there stay as they are, and so does a missing edit history.
    Repairing twice changes nothing more.
    """
    return landing.withColumns({
        **{c: placeholder_to_null(F.col(c)) for c in LOOKED_UP_TEXTS},
        "hashtags": F.coalesce("hashtags", extract_hashtags(F.coalesce("text", F.lit("")))),
        "attachments_media_keys": default_empty(F.col("attachments_media_keys"), T.StringType()),
        "referenced_tweets": default_empty(F.col("referenced_tweets"), STRING_MAP),
        "entities_mentions": default_empty(F.col("entities_mentions"), STRING_MAP),
    })


def protected_accounts(landing: DataFrame) -> DataFrame:
    """``user_id`` of every account that any row shows as protected."""
    return landing.where(F.col("user_protected") & F.col("user_id").isNotNull()).select("user_id").distinct()


def without_accounts(landing: DataFrame, accounts: DataFrame) -> DataFrame:
    """The landing rows that none of ``accounts`` wrote, whether the row names
    it as author or as looked-up user.  Replies to an account and mentions of
    it stay."""
    authors = accounts.select(F.col("user_id").alias("author_id"))
    kept = landing.join(accounts, "user_id", "left_anti").join(authors, "author_id", "left_anti")
    return kept.select(*landing.columns)


def export_accounts(landing: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Write everything landed about ``accounts`` (``account_id``) to the new folder
    ``path``: whole landing rows, each account's in a folder of its own.

    ``relations`` tells what a row has to do with the account: ``author``,
    ``reply`` or ``mention``.  Returns the written rows.
    """
    mentioned = F.transform("entities_mentions", lambda m: m["id"])
    named = F.array_distinct(F.array_compact(F.concat(
        F.array("author_id", "user_id", "in_reply_to_user_id"), F.coalesce(mentioned, F.array().cast("array<string>")))))
    account = F.col("account_id")
    relations = F.array_compact(F.array(
        F.when((F.col("author_id") == account) | (F.col("user_id") == account), "author"),
        F.when(F.col("in_reply_to_user_id") == account, "reply"),
        F.when(F.array_contains(mentioned, account), "mention")))
    found = (landing.withColumn("account_id", F.explode(named)).join(accounts.distinct(), "account_id", "left_semi")
             .withColumn("relations", relations))
    found.hint("rebalance", "account_id").write.partitionBy("account_id").parquet(path)
    # Declared, because ids may look like numbers.
    return landing.sparkSession.read.schema(found.schema).parquet(path)


def stored_ids(ids: DataFrame) -> DataFrame:
    """Ids written to the shared folder and read back.  Unlike a checkpoint's,
    their size is known to Spark, which then joins few ids to wide rows without
    shuffling the rows."""
    path = run_dir(ids.sparkSession, "ids")
    ids.write.parquet(path)
    return ids.sparkSession.read.schema(ids.schema).parquet(path)


def copy_without_accounts(source: Warehouse, target: Warehouse, landing: DataFrame, accounts: DataFrame) -> None:
    """Copy a warehouse into the new one ``target`` without ``accounts`` and
    their posts.

    ``landing`` holds the landing rows that stay (see ``without_accounts``).
    Places and media stay in the hours in which one of these rows carries them.
    The stored rows are copied as they are; only the totals and the per-post
    fact are computed anew.  ``source`` is left for its owner to drop.
    """
    ids = landing.select(F.col("id").alias("tweet_id"))
    authors = accounts.select(F.col("user_id").alias("author_id"))
    by_others = source.table("dim_post").where("tweet_id IS NOT NULL").join(authors, "author_id", "left_anti")
    # Few posts by others are gone, so whole posts needn't be shuffled to find those that stay.
    gone = stored_ids(by_others.select("tweet_id").join(ids, "tweet_id", "left_anti").distinct())
    target.insert("dim_post", by_others.join(gone, "tweet_id", "left_anti"))
    target.insert("dim_user", source.table("dim_user").join(accounts, "user_id", "left_anti"))
    for name in ("dim_place", "dim_media"):
        build, key = DIMENSIONS[name]
        carried = build(landing).select(key, *HOUR)
        target.insert(name, source.table(name).join(carried, [key, *HOUR], "left_semi"))
    posts, users, places, media = (target.table(f"dim_{d}") for d in ("post", "user", "place", "media"))
    target.insert("fact_post_engagement", source.table("fact_post_engagement")
                  .join(posts.select("tweet_id"), "tweet_id", "left_semi"))
    target.insert("fact_user_activity", source.table("fact_user_activity").join(accounts, "user_id", "left_anti"))
    run_id = new_run_id()
    target.publish("fact_user_posts", facts.fact_user_posts(posts, users, media), run_id)
    target.insert("fact_totals", facts.fact_totals(posts, users, media, places).withColumn("run_id", F.lit(run_id)))


def erase_accounts(landing: DataFrame, warehouse: Warehouse, path: str, target: Warehouse) -> DataFrame:
    """Erase the accounts that have gone protected, with all posts collected
    before.  What is left of ``landing`` is written by hour to the new folder
    ``path`` and returned; what is left of ``warehouse`` goes to ``target``."""
    accounts = stored_ids(protected_accounts(landing))
    write_landing(without_accounts(landing, accounts), path)
    kept = read_landing(landing.sparkSession, path)
    copy_without_accounts(warehouse, target, kept, accounts)
    return kept
