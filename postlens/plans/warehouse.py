"""Warehouse jobs: dimension loads (first and incremental), facts and the
five dashboard insights, over the landing records of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import dimensions as dims
from postlens.operators import facts, insights
from postlens.operators.basic import after_batch, distinct_by_digest
from postlens.plans.inputs import landing
from postlens.session import run_dir
from postlens.sources.catalog import Warehouse, new_run_id

# Batch high-water mark that splits landing into a first and a second load:
# the poll rounds of the first seven days (7 * 24 * 12 five-minute rounds).
FIRST_LOAD_LAST_BATCH = 2016


def new_warehouse(spark: SparkSession, name: str, tables: list[str] | None = None) -> Warehouse:
    """A warehouse in a fresh folder and database, with the given tables."""
    root = run_dir(spark, name)
    database = "postlens_" + root.rsplit("-", 1)[-1]
    return Warehouse(spark, root, database).create(tables)


# ---------------------------------------------------------------- dimensions

def _first_load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = new_warehouse(spark, f"load_{table}", [table])
    build, _ = dims.DIMENSIONS[table]
    wh.insert(table, build(landing(spark, data_dir)))
    return wh.table(table)


def load_dim_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the post dimension into a new hour-partitioned table."""
    return _first_load(spark, data_dir, "dim_post")


def load_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the user dimension into a new hour-partitioned table."""
    return _first_load(spark, data_dir, "dim_user")


def load_dim_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the place dimension into a new hour-partitioned table."""
    return _first_load(spark, data_dir, "dim_place")


def load_dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the media dimension into a new hour-partitioned table."""
    return _first_load(spark, data_dir, "dim_media")


def two_loads(spark: SparkSession, data_dir: str, table: str,
              last_batch: int = FIRST_LOAD_LAST_BATCH) -> DataFrame:
    """Load ``table`` from landing rows up to ``last_batch``, then from the
    later rows, inserting only (key, hour) pairs the first load lacks."""
    wh = new_warehouse(spark, f"incremental_{table}", [table])
    build, _ = dims.DIMENSIONS[table]
    rows = landing(spark, data_dir)
    wh.insert(table, build(rows.where(F.col("batch_id") <= last_batch)))
    wh.insert(table, build(after_batch(rows, last_batch), existing=wh.table(table)))
    return wh.table(table)


def incremental_dim_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive post-dimension loads."""
    return two_loads(spark, data_dir, "dim_post").select(
        "tweet_id", "like_count", "retweet_count", "impression_count", "tweet_date",
        "hashtags_list", "year", "month", "day", "hour")


def incremental_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive user-dimension loads."""
    return two_loads(spark, data_dir, "dim_user").select(
        "user_id", "username", "followers_count", "verified", "protected",
        "user_popularity", "year", "month", "day", "hour")


def incremental_dim_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive place-dimension loads."""
    return two_loads(spark, data_dir, "dim_place").select(
        "place_id", "place_name", "place_type", "year", "month", "day", "hour")


def incremental_dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive media-dimension loads."""
    return two_loads(spark, data_dir, "dim_media").select(
        "media_id", "media_type", "year", "month", "day", "hour")


# --------------------------------------------------------------------- facts

def _dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    rows = landing(spark, data_dir)
    return {name: build(rows) for name, (build, _) in dims.DIMENSIONS.items()}


def build_fact_post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert engagement versions of posts not yet in the stored fact."""
    wh = new_warehouse(spark, "fact_post_engagement", ["fact_post_engagement"])
    d = _dimensions(spark, data_dir)
    wh.insert("fact_post_engagement",
              facts.fact_post_engagement(d["dim_post"], wh.table("fact_post_engagement")))
    return wh.table("fact_post_engagement")


def build_fact_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert activity versions of users not yet in the stored fact."""
    wh = new_warehouse(spark, "fact_user_activity", ["fact_user_activity"])
    d = _dimensions(spark, data_dir)
    wh.insert("fact_user_activity",
              facts.fact_user_activity(d["dim_user"], wh.table("fact_user_activity")))
    return wh.table("fact_user_activity")


def build_fact_user_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the per-post fact, publish it as a new run (which replaces
    the stored fact for readers) and return the latest run."""
    wh = new_warehouse(spark, "fact_user_posts", ["fact_user_posts"])
    rows = landing(spark, data_dir)
    # The fact ignores repeated rows, so nothing needs a distinct over whole
    # rows with their texts first.
    wh.publish("fact_user_posts", facts.fact_user_posts(
        dims.post_rows(rows), dims.user_rows(rows), dims.dim_media(rows)), new_run_id())
    return wh.table("fact_user_posts")


def build_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's totals row under a new run_id and return it."""
    wh = new_warehouse(spark, "fact_totals", ["fact_totals"])
    d = _dimensions(spark, data_dir)
    run_id = new_run_id()
    totals = facts.fact_totals(d["dim_post"], d["dim_user"], d["dim_media"], d["dim_place"])
    wh.insert("fact_totals", totals.select(F.lit(run_id).alias("run_id"), "*"))
    return wh.table("fact_totals").where(F.col("run_id") == run_id).drop("run_id")


# ------------------------------------------------------------------ insights

# The insights below read the dimensions as the first load builds them from
# landing.  Only the columns an insight needs leave each task: the rows are
# deduplicated by a digest of the whole dimension row (see
# distinct_by_digest), which keeps the same rows as a full-row DISTINCT.

def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent hashtags over the post dimension."""
    posts = distinct_by_digest(dims.post_rows(landing(spark, data_dir)), ["hashtags_list"])
    return insights.top_hashtags(posts)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten usernames with the highest follower count seen."""
    users = distinct_by_digest(dims.user_rows(landing(spark, data_dir)), ["username", "followers_count"])
    return insights.top_users(users)


def posts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-dimension rows per UTC weekday, Monday to Sunday."""
    posts = distinct_by_digest(dims.post_rows(landing(spark, data_dir)), ["tweet_date"])
    return insights.posts_by_weekday(posts)


def media_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media-dimension rows per media type."""
    return insights.media_type_counts(dims.dim_media(landing(spark, data_dir)))


def popularity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-dimension rows per popularity tier."""
    users = distinct_by_digest(dims.user_rows(landing(spark, data_dir)), ["user_popularity"])
    return insights.popularity_counts(users)


# ------------------------------------------------- reference SQL (DuckDB)

# UTC hour columns of a landing row.
_HOUR_SQL = """
  CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
  CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
  CAST(day(created_at AT TIME ZONE 'UTC') AS INTEGER) AS day,
  CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour"""

DIM_POST_SQL = f"""
SELECT DISTINCT id AS tweet_id, author_id, text AS tweet_text, hashtags AS hashtags_list,
  public_metrics_retweet_count AS retweet_count, public_metrics_reply_count AS reply_count,
  public_metrics_like_count AS like_count, public_metrics_quote_count AS quote_count,
  public_metrics_impression_count AS impression_count, lang AS language, created_at AS tweet_date,
  reply_settings AS who_can_reply, attachments_media_keys AS media_ids, geo_place_id AS tweet_location,
  edit_history_tweet_ids AS edit_history_ids, {_HOUR_SQL}
FROM landing_posts WHERE id IS NOT NULL"""

DIM_USER_SQL = f"""
SELECT DISTINCT user_id, user_username AS username, user_name AS name,
  user_description AS profile_description, user_location AS location,
  user_profile_image_url AS profile_image, user_pinned_tweet_id AS pinned_tweet_id,
  user_created_at AS profile_creation_date, user_protected AS protected, user_verified AS verified,
  user_public_metrics_followers_count AS followers_count,
  user_public_metrics_following_count AS following_count,
  user_public_metrics_tweet_count AS tweet_count, user_public_metrics_listed_count AS listed_count,
  CASE WHEN user_public_metrics_followers_count > 5000 THEN 'High'
       WHEN user_public_metrics_followers_count >= 1000 THEN 'Middle' ELSE 'Low' END AS user_popularity,
  {_HOUR_SQL}
FROM landing_posts WHERE user_id IS NOT NULL"""


def _no_placeholder(column: str) -> str:
    return f"CASE WHEN {column} IN ('NaN', 'null') THEN NULL ELSE {column} END"


DIM_PLACE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_no_placeholder('place_id')} AS place_id, {_no_placeholder('place_name')} AS place_name,
    {_no_placeholder('place_full_name')} AS place_fullname, {_no_placeholder('place_country')} AS place_country,
    {_no_placeholder('place_country_code')} AS place_country_code,
    {_no_placeholder('place_place_type')} AS place_type, {_HOUR_SQL}
  FROM landing_posts) WHERE place_id IS NOT NULL"""

DIM_MEDIA_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_no_placeholder('media_media_key')} AS media_id, {_no_placeholder('media_type')} AS media_type,
    {_HOUR_SQL}
  FROM landing_posts) WHERE media_id IS NOT NULL"""

_DIMS_CTE = f"""WITH dim_post AS ({DIM_POST_SQL}), dim_user AS ({DIM_USER_SQL}),
dim_place AS ({DIM_PLACE_SQL}), dim_media AS ({DIM_MEDIA_SQL})"""


def _two_loads_sql(dim_sql: str, key: str, columns: str) -> str:
    first = dim_sql.replace("FROM landing_posts", "FROM landing_posts WHERE batch_id <= 2016", 1)
    second = dim_sql.replace("FROM landing_posts", "FROM landing_posts WHERE batch_id > 2016", 1)
    first = first.replace("WHERE batch_id <= 2016 WHERE", "WHERE batch_id <= 2016 AND")
    second = second.replace("WHERE batch_id > 2016 WHERE", "WHERE batch_id > 2016 AND")
    return f"""WITH l1 AS ({first}), l2 AS ({second})
SELECT {columns} FROM l1
UNION ALL
SELECT {columns} FROM l2 WHERE NOT EXISTS (
  SELECT 1 FROM l1 WHERE l1.{key} = l2.{key} AND l1.year = l2.year AND l1.month = l2.month
    AND l1.day = l2.day AND l1.hour = l2.hour)"""


INCREMENTAL_DIM_POST_SQL = _two_loads_sql(
    DIM_POST_SQL, "tweet_id",
    "tweet_id, like_count, retweet_count, impression_count, tweet_date, hashtags_list, year, month, day, hour")
INCREMENTAL_DIM_USER_SQL = _two_loads_sql(
    DIM_USER_SQL, "user_id",
    "user_id, username, followers_count, verified, protected, user_popularity, year, month, day, hour")
INCREMENTAL_DIM_PLACE_SQL = _two_loads_sql(
    DIM_PLACE_SQL, "place_id", "place_id, place_name, place_type, year, month, day, hour")
INCREMENTAL_DIM_MEDIA_SQL = _two_loads_sql(
    DIM_MEDIA_SQL, "media_id", "media_id, media_type, year, month, day, hour")

FACT_POST_ENGAGEMENT_SQL = f"""{_DIMS_CTE}
SELECT DISTINCT tweet_id, like_count, retweet_count, reply_count, quote_count, impression_count,
  CAST(coalesce(len(hashtags_list), 0) AS BIGINT) AS hashtags_count,
  CAST(coalesce(len(media_ids), 0) AS BIGINT) AS media_count
FROM dim_post"""

FACT_USER_ACTIVITY_SQL = f"""{_DIMS_CTE}
SELECT DISTINCT user_id, tweet_count, followers_count, following_count FROM dim_user"""

FACT_USER_POSTS_SQL = f"""{_DIMS_CTE},
per_post AS (SELECT tweet_id, max(author_id) FILTER (author_id IN (SELECT user_id FROM dim_user)) AS user_id,
  max(coalesce(len(hashtags_list), 0)) AS num_hashtags FROM dim_post GROUP BY tweet_id),
keys AS (SELECT DISTINCT tweet_id, unnest(media_ids) AS media_id FROM dim_post),
matched AS (SELECT tweet_id, count(DISTINCT media_id) AS n FROM keys
  WHERE media_id IN (SELECT media_id FROM dim_media) GROUP BY tweet_id)
SELECT p.tweet_id, p.user_id,
  CAST(p.num_hashtags AS BIGINT) AS num_hashtags, CAST(coalesce(m.n, 0) AS BIGINT) AS num_media
FROM per_post p LEFT JOIN matched m USING (tweet_id)"""

FACT_TOTALS_SQL = f"""{_DIMS_CTE},
keys AS (SELECT DISTINCT unnest(media_ids) AS media_id FROM dim_post),
u AS (SELECT * FROM dim_user WHERE user_id IN (SELECT author_id FROM dim_post)),
m AS (SELECT * FROM dim_media WHERE media_id IN (SELECT media_id FROM keys)),
pl AS (SELECT * FROM dim_place WHERE place_id IN (SELECT tweet_location FROM dim_post))
SELECT
  (SELECT count(DISTINCT tweet_id) FROM dim_post WHERE dayofweek(tweet_date AT TIME ZONE 'UTC') IN (5, 6)) AS count_weekend_tweets,
  (SELECT count(DISTINCT tweet_id) FROM dim_post WHERE dayofweek(tweet_date AT TIME ZONE 'UTC') NOT IN (5, 6)) AS count_week_tweets,
  (SELECT count(DISTINCT user_id) FROM u WHERE verified) AS verified_user_count,
  (SELECT count(DISTINCT user_id) FROM u WHERE protected) AS protected_user_count,
  (SELECT count(DISTINCT user_id) FROM u WHERE user_popularity = 'High') AS high_popularity_user_count,
  (SELECT count(DISTINCT user_id) FROM u WHERE user_popularity = 'Middle') AS middle_popularity_user_count,
  (SELECT count(DISTINCT user_id) FROM u WHERE user_popularity = 'Low') AS low_popularity_user_count,
  (SELECT count(DISTINCT media_id) FROM m WHERE media_type = 'photo') AS photo_media_count,
  (SELECT count(DISTINCT media_id) FROM m WHERE media_type = 'video') AS video_media_count,
  (SELECT count(DISTINCT place_id) FROM pl WHERE place_type = 'city') AS city_count,
  (SELECT count(DISTINCT tweet_id) FROM dim_post WHERE who_can_reply <> 'everyone') AS limited_reply_tweet_count"""

TOP_HASHTAGS_SQL = f"""{_DIMS_CTE},
c AS (SELECT h AS hashtag, count(*) AS count FROM (SELECT unnest(hashtags_list) AS h FROM dim_post)
      GROUP BY h)
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM c ORDER BY count DESC, hashtag LIMIT 10"""

TOP_USERS_SQL = f"""{_DIMS_CTE},
c AS (SELECT username, max(followers_count) AS followers_count FROM dim_user
      WHERE username IS NOT NULL GROUP BY username HAVING max(followers_count) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY followers_count DESC, username) AS INTEGER) AS rank,
  username, followers_count
FROM c ORDER BY followers_count DESC, username LIMIT 10"""

POSTS_BY_WEEKDAY_SQL = f"""{_DIMS_CTE}
SELECT CAST(isodow(tweet_date AT TIME ZONE 'UTC') AS INTEGER) AS day_no,
  dayname(tweet_date AT TIME ZONE 'UTC') AS week_day, count(*) AS count
FROM dim_post WHERE tweet_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1"""

MEDIA_TYPE_COUNTS_SQL = f"""{_DIMS_CTE}
SELECT media_type, count(*) AS count FROM dim_media
WHERE media_type IS NOT NULL AND media_type NOT IN ('NaN', 'null') GROUP BY media_type"""

POPULARITY_COUNTS_SQL = f"""{_DIMS_CTE}
SELECT user_popularity, count(*) AS count FROM dim_user GROUP BY user_popularity"""
