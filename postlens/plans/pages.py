"""Jobs over stored search pages: splitting, enrichment, JSON lines, and
page-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import parse_created_at
from postlens.operators import pages as P
from postlens.operators.enrich import enrich_pages
from postlens.plans.inputs import search_pages
from postlens.session import run_dir
from postlens.sources import pages as S
from postlens.sources.lines import read_json_lines, write_json_lines


def page_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post of every stored page, with its position."""
    return S.page_posts(search_pages(spark, data_dir))


def page_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page and user id, the later entry of a page winning."""
    return S.page_users(search_pages(spark, data_dir))


def page_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page and media key, the later entry winning."""
    return S.page_media(search_pages(spark, data_dir))


def page_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page and place id, the later entry winning."""
    return S.page_places(search_pages(spark, data_dir))


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that repeat an earlier page of the same term byte for byte."""
    return P.duplicate_pages(search_pages(spark, data_dir))


def page_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, posts and the author, media and place lookups that miss."""
    return P.page_lookup_misses(search_pages(spark, data_dir))


def enriched_columns(post: str = "post") -> list:
    p = F.col(post)
    return [
        p["id"].alias("id"),
        p["author_id"].alias("author_id"),
        parse_created_at(p["created_at"]).alias("created_at"),
        p["batch_id"].alias("batch_id"),
        p["hashtags"].alias("hashtags"),
        p["user"]["username"].alias("user_username"),
        p["user"]["public_metrics"]["followers_count"].alias("user_followers_count"),
        p["media"]["media_key"].alias("media_key"),
        p["media"]["type"].alias("media_type"),
        p["place"]["id"].alias("place_id"),
        p["place"]["place_type"].alias("place_type"),
    ]


def enrich_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every page's posts, write them as JSON lines under a new
    folder, and return the enriched posts with their page."""
    enriched = enrich_pages(search_pages(spark, data_dir))
    write_json_lines(enriched, f"{run_dir(spark, 'enriched_lines')}/lines")
    return enriched.select("page_id", *enriched_columns())


def json_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched posts as JSON lines and read them back with the post
    schema."""
    path = f"{run_dir(spark, 'json_lines')}/lines"
    write_json_lines(enrich_pages(search_pages(spark, data_dir)), path)
    back = read_json_lines(spark, path)
    return back.select(
        F.col("post.id").alias("id"), F.col("post.author_id").alias("author_id"),
        parse_created_at(F.col("post.created_at")).alias("created_at"),
        F.col("post.batch_id").alias("batch_id"), F.col("post.hashtags").alias("hashtags"),
        F.col("post.media.media_key").alias("media_key"),
    )
