"""Enrichment: attach to each post its author, first media item, place,
hashtags and poll round, using only the side lists of the page it came in.

Lookups run per page row with higher-order functions before the posts are
exploded, so the side lists are read once per page and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import extract_hashtags
from postlens.functions.values import to_string_maps
from postlens.sources.pages import lookup


def attach_author(post: Column, users: Column) -> Column:
    """The page's user whose id is the post's author_id; null on a miss."""
    return lookup(users, "id", post["author_id"])


def attach_media(post: Column, media: Column) -> Column:
    """The page's media item of the post's first media key only."""
    first_key = F.try_element_at(post["attachments"]["media_keys"], F.lit(1))
    return lookup(media, "media_key", first_key)


def attach_place(post: Column, places: Column) -> Column:
    """The page's place whose id is the post's geo.place_id."""
    return lookup(places, "id", post["geo"]["place_id"])


def stamp_batch(batch_id: Column) -> Column:
    """Every post of a page gets the page's poll round as its batch_id."""
    return batch_id.cast("int")


def _enriched(post: Column, users: Column, media: Column, places: Column,
              batch_id: Column) -> Column:
    refs = to_string_maps(post["referenced_tweets"])
    mentions = to_string_maps(post["entities"]["mentions"])
    return F.struct(
        post["id"].alias("id"),
        post["text"].alias("text"),
        post["author_id"].alias("author_id"),
        post["conversation_id"].alias("conversation_id"),
        post["created_at"].alias("created_at"),
        post["lang"].alias("lang"),
        post["reply_settings"].alias("reply_settings"),
        post["edit_history_tweet_ids"].alias("edit_history_tweet_ids"),
        post["public_metrics"].alias("public_metrics"),
        post["in_reply_to_user_id"].alias("in_reply_to_user_id"),
        refs.alias("referenced_tweets"),
        F.when(post["entities"].isNotNull(), F.struct(mentions.alias("mentions"))).alias("entities"),
        post["attachments"].alias("attachments"),
        post["geo"].alias("geo"),
        stamp_batch(batch_id).alias("batch_id"),
        extract_hashtags(post["text"]).alias("hashtags"),
        attach_author(post, users).alias("user"),
        attach_media(post, media).alias("media"),
        attach_place(post, places).alias("place"),
    )


def enrich_pages(pages: DataFrame) -> DataFrame:
    """One enriched post per element of every page's ``data``, re-fetched
    pages included, as columns ``page_id``, ``position`` and ``post``.

    ``pages`` is the output of ``read_search_pages``.  A lookup miss or an
    absent side list leaves that field null and keeps the post.
    """
    # lookup() takes the last matching entry, so the later entry of a page
    # wins without deduplicating the side lists first.
    users = F.col("page.includes.users")
    media = F.col("page.includes.media")
    places = F.col("page.includes.places")
    posts = F.transform(
        F.col("page.data"),
        lambda p: _enriched(p, users, media, places, F.col("round_no")),
    )
    return pages.select("page_id", F.posexplode(posts).alias("position", "post"))
