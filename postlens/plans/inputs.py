"""Readers of the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import LANDING, POST_LINES, SEARCH_PAGES
from postlens.session import use_utc
from postlens.sources.pages import parse_pages

SEARCH_TERMS_DDL = "term_id bigint, term string, lang string, active boolean"


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(LANDING).parquet(f"{data_dir}/landing_posts.parquet")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_pages(spark.read.schema(SEARCH_PAGES).parquet(f"{data_dir}/search_pages.parquet"))


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(POST_LINES).parquet(f"{data_dir}/post_lines.parquet")


def post_lines_path(data_dir: str) -> str:
    return f"{data_dir}/post_lines.parquet"


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SEARCH_TERMS_DDL).parquet(f"{data_dir}/search_terms.parquet")


def opinion_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/opinion_posts.parquet").select("id", "batch_id", "text")


def sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/sentiment_words.parquet").select("word", "strength", "negates")
