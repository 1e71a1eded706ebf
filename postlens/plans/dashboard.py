"""The whole way from collected posts to the dashboard and to reports over the
stored warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.enrich import enrich_pages
from postlens.operators.dimensions import DIMENSIONS
from postlens.plans.inputs import landing, search_pages
from postlens.plans.warehouse import FIRST_LOAD_LAST_BATCH, new_warehouse
from postlens.session import run_dir
from postlens.sources.catalog import Warehouse
from postlens.sources.lines import read_line_stream, write_json_lines
from postlens.streaming.dashboard import LiveDashboard
from postlens.streaming.ingest import await_all, ingest_stream, read_landed
from postlens.streaming.warehouse import INSIGHTS, WarehouseRefresh, load_late_posts

def dashboard_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all stored search pages, hand the posts on as JSON lines, ingest
    these, load the warehouse and return its five insights in one table."""
    root = run_dir(spark, "dashboard")
    write_json_lines(enrich_pages(search_pages(spark, data_dir)), f"{root}/lines")
    lines = read_line_stream(spark, f"{root}/lines", format="text")
    await_all(ingest_stream(lines, f"{root}/landing", f"{root}/rejects", f"{root}/checkpoint", once=True))
    refresh = WarehouseRefresh(new_warehouse(spark, "dashboard_warehouse"))
    refresh.load(read_landed(spark, f"{root}/landing"))
    return refresh.dashboard.figures().where(F.col("insight").isin(*INSIGHTS))


def post_report(warehouse: Warehouse) -> DataFrame:
    """One row per stored post: author, attachments, highest engagement and the
    author's highest follower count, from the facts."""
    engagement = warehouse.table("fact_post_engagement").groupBy("tweet_id").agg(
        F.max("like_count").alias("likes"), F.max("impression_count").alias("impressions"))
    followers = warehouse.table("fact_user_activity").groupBy("user_id").agg(
        F.max("followers_count").alias("followers"))
    return (warehouse.table("fact_user_posts").join(engagement, "tweet_id", "left").join(followers, "user_id", "left")
            .select("tweet_id", "user_id", "num_hashtags", "num_media", "likes", "impressions", "followers"))


def warehouse_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse in three refresh passes, a week of poll rounds each
    and then the rest, and report its posts."""
    warehouse, rows = new_warehouse(spark, "post_report"), landing(spark, data_dir)
    refresh = WarehouseRefresh(warehouse)
    for part in weekly_passes(rows):
        refresh.load(part)
    return post_report(warehouse)


def weekly_passes(rows: DataFrame) -> list[DataFrame]:
    """Landing rows as three passes see them: a week of poll rounds each, then the rest."""
    batch, week = F.col("batch_id"), FIRST_LOAD_LAST_BATCH
    return [rows.where(p) for p in (batch <= week, (batch > week) & (batch <= 2 * week), batch > 2 * week)]


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals and the five insights after each of four passes over the
    landing rows, the last of which brings nothing new."""
    warehouse = new_warehouse(spark, "live_dashboard", list(DIMENSIONS))
    dashboard, passes = LiveDashboard(warehouse), weekly_passes(landing(spark, data_dir))
    shown = []
    for number, rows in enumerate([*passes, passes[-1]], 1):
        loaded = load_late_posts(rows, warehouse, f"pass-{number}")
        dashboard.update({name: new for name, (new, _) in loaded.items()}, f"pass-{number}")
        shown.append(dashboard.figures().select(F.lit(number).alias("pass_no"), "*").checkpoint())
    return reduce(DataFrame.unionByName, shown)


# ------------------------------------------------- reference SQL (DuckDB)

# A pass stores rows of an id and hour not stored before, and figures of ids
# not stored before, so those of the first pass that holds them count.
WAREHOUSE_POST_REPORT_SQL = """
WITH delivered AS (SELECT *, CASE WHEN batch_id <= 2016 THEN 1 WHEN batch_id <= 4032 THEN 2 ELSE 3 END AS pass
  FROM landing_posts),
posts AS (SELECT *, min(pass) OVER (PARTITION BY id, date_trunc('hour', created_at)) AS hour_pass,
  min(pass) OVER (PARTITION BY id) AS first_pass FROM delivered WHERE id IS NOT NULL),
users AS (SELECT user_id, user_public_metrics_followers_count AS followers_count, pass,
  min(pass) OVER (PARTITION BY user_id) AS first_pass FROM delivered WHERE user_id IS NOT NULL),
followers AS (SELECT user_id, max(followers_count) AS followers FROM users WHERE pass = first_pass GROUP BY user_id),
per_post AS (SELECT id AS tweet_id, max(author_id) FILTER (author_id IN (SELECT user_id FROM users)) AS user_id,
  CAST(max(coalesce(len(hashtags), 0)) AS BIGINT) AS num_hashtags,
  max(public_metrics_like_count) FILTER (pass = first_pass) AS likes,
  max(public_metrics_impression_count) FILTER (pass = first_pass) AS impressions
  FROM posts WHERE pass = hour_pass GROUP BY id),
keys AS (SELECT id AS tweet_id, unnest(attachments_media_keys) AS media_id FROM posts WHERE pass = hour_pass),
media AS (SELECT tweet_id, count(DISTINCT media_id) AS num_media FROM keys
  WHERE media_id IN (SELECT media_media_key FROM landing_posts WHERE media_media_key NOT IN ('NaN', 'null'))
  GROUP BY tweet_id)
SELECT tweet_id, user_id, num_hashtags, coalesce(num_media, 0) AS num_media, likes, impressions, followers
FROM per_post LEFT JOIN media USING (tweet_id) LEFT JOIN followers USING (user_id)"""
