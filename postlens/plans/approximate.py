"""Approximate and scored jobs: sketch-based totals, reach, rankings and
quantiles, and post sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import approx as A
from postlens.operators import dimensions as D
from postlens.operators.basic import distinct_by_digest
from postlens.operators import opinions
from postlens.plans.inputs import landing, opinion_posts, sentiment_words
from postlens.session import run_dir


def fact_totals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven totals with approximate distinct counts.  Sketches ignore
    repeats, so posts and users aren't deduplicated first."""
    rows = landing(spark, data_dir)
    return A.fact_totals_approx(D.post_rows(rows), D.user_rows(rows), D.dim_media(rows), D.dim_place(rows))


def hashtag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag, approximate distinct authors and posts."""
    return A.hashtag_reach_approx(landing(spark, data_dir))


def top_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top ten hashtags over the post dimension."""
    posts = distinct_by_digest(D.post_rows(landing(spark, data_dir)), ["hashtags_list"])
    return A.top_hashtags_approx(posts)


def daily_active_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, approximate distinct authors."""
    return A.daily_active_authors_approx(landing(spark, data_dir))


def engagement_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, posts and approximate median and 90th percentile of peak likes."""
    return A.engagement_quantiles_approx(landing(spark, data_dir))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = landing(spark, data_dir).select("id", "batch_id", "text").unionByName(opinion_posts(spark, data_dir))
    return opinions.latest_texts(posts)


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment of every post by the rated words of everyday English."""
    return opinions.rate_posts(_texts(spark, data_dir), sentiment_words(spark, data_dir))


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post by weights that all words get from the posts themselves."""
    texts = _texts(spark, data_dir).checkpoint()
    labelled = opinions.rate_posts(texts, sentiment_words(spark, data_dir)).select("id", "label").checkpoint()
    path = f"{run_dir(spark, 'learned_sentiment')}/words"
    opinions.learn_words(texts.join(labelled, "id")).write.parquet(path)
    return opinions.score_posts(texts, spark.read.parquet(path))
