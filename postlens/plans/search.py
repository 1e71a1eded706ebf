"""Search jobs: matching, look-back window, per-term cap and poll rounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from postlens.operators import search as S
from postlens.operators.search_index import SearchIndex
from postlens.plans.inputs import landing, search_terms
from postlens.plans.warehouse import FIRST_LOAD_LAST_BATCH
from postlens.session import run_dir

# Poll day used by the window and round jobs.
AS_OF = dt.date(2024, 3, 15)

# Searched for beside the active terms.
PHRASES = ("this week", "big win", "free time", "our team", "next match", "final exam", "online class", "education day")


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts an active search term would return, one row per (term, post)."""
    return S.search_posts(landing(spark, data_dir), search_terms(spark, data_dir))


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts created in the six whole days before the poll day."""
    return S.recent_posts(landing(spark, data_dir), AS_OF)


def cap_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest matching posts per search term, ranked."""
    matches = S.search_posts(landing(spark, data_dir), search_terms(spark, data_dir))
    return S.cap_per_keyword(matches).select("term", "rank", "id", "created_at")


def fetch_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One emulated poll round: per term the 100 newest matches of the look-back window, with the next batch id."""
    return S.fetch_round(landing(spark, data_dir), search_terms(spark, data_dir), AS_OF)


def posts_by_term_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active term and UTC day, the distinct posts the search would match."""
    matches = S.search_posts(landing(spark, data_dir), search_terms(spark, data_dir))
    return (matches.groupBy("term", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts")))


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the landed posts in two batches and answer the active terms and some
    phrases from the index."""
    index, posts = SearchIndex(spark, run_dir(spark, "search_index")), landing(spark, data_dir)
    first = F.col("batch_id") <= FIRST_LOAD_LAST_BATCH
    index.add(posts.where(first), "first")
    index.add(posts.where(~first), "later")
    terms = [r["term"] for r in search_terms(spark, data_dir).where("active").select("term").collect()]
    return index.search([*terms, *PHRASES])


# ------------------------------------------------- reference SQL (DuckDB)

SEARCH_POSTS_SQL = r"""
SELECT t.term, l.id, min(l.created_at) AS created_at
FROM landing_posts l JOIN search_terms t ON t.active
WHERE l.lang = 'en' AND len(l.hashtags) > 0 AND l.id IS NOT NULL
  AND list_contains(regexp_split_to_array(lower(l.text), '[^\p{L}\p{N}_]+'), lower(t.term))
GROUP BY t.term, l.id"""

RECENT_POSTS_SQL = """
SELECT id, min(created_at) AS created_at FROM landing_posts
WHERE id IS NOT NULL AND created_at >= TIMESTAMPTZ '2024-03-09 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2024-03-15 00:00:00+00'
GROUP BY id"""

CAP_PER_TERM_SQL = f"""
WITH m AS ({SEARCH_POSTS_SQL}),
r AS (SELECT term, CAST(row_number() OVER (PARTITION BY term
        ORDER BY created_at DESC, CAST(id AS DECIMAL(38,0)) DESC) AS INTEGER) AS rank, id, created_at FROM m)
SELECT term, rank, id, created_at FROM r WHERE rank <= 100"""

FETCH_ROUND_SQL = f"""
WITH m AS ({SEARCH_POSTS_SQL}),
w AS (SELECT * FROM m WHERE created_at >= TIMESTAMPTZ '2024-03-09 00:00:00+00'
      AND created_at < TIMESTAMPTZ '2024-03-15 00:00:00+00'),
r AS (SELECT term, CAST(row_number() OVER (PARTITION BY term
        ORDER BY created_at DESC, CAST(id AS DECIMAL(38,0)) DESC) AS INTEGER) AS rank, id, created_at FROM w)
SELECT term, rank, id, created_at,
  (SELECT CAST(coalesce(max(batch_id), 0) + 1 AS INTEGER) FROM landing_posts) AS batch_id
FROM r WHERE rank <= 100"""

POSTS_BY_TERM_DAILY_SQL = f"""
WITH m AS ({SEARCH_POSTS_SQL})
SELECT term, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts FROM m GROUP BY 1, 2"""
