"""Report jobs over the landing records of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import activity, trends
from postlens.operators import analytics as A
from postlens.operators.influence import account_influence as score_accounts
from postlens.operators.threads import reply_threads as resolve_threads
from postlens.plans.inputs import landing


def trending_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the five hashtags carried by the most distinct posts."""
    return A.trending_hashtags_daily(landing(spark, data_dir))


def engagement_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag, distinct posts and the sums of their peak counters."""
    return A.engagement_by_hashtag(landing(spark, data_dir))


def user_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, distinct posts, summed peak likes, retweets and impressions, and the latest post time."""
    return A.user_engagement_totals(landing(spark, data_dir))


def posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour, delivered rows, distinct posts and rows delivered more than an hour late."""
    return A.posts_per_hour(landing(spark, data_dir))


def redelivered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts delivered more than once, with their counter versions and batch span."""
    return A.redelivered_posts(landing(spark, data_dir))


def user_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose snapshots fall in more than one popularity tier."""
    return A.user_tier_changes(landing(spark, data_dir))


def posts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country of the looked-up place, distinct posts and places."""
    return A.posts_by_country(landing(spark, data_dir))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per language code, unknown language as its own group."""
    return A.language_mix(landing(spark, data_dir))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned username, the distinct posts mentioning it."""
    return A.mention_counts(landing(spark, data_dir))


def reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referenced post and reference type, the distinct referring posts."""
    return A.reference_counts(landing(spark, data_dir))


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with an edit history, their number of versions and original id."""
    return A.edited_posts(landing(spark, data_dir))


def conversation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with at least two posts: posts, authors and time span."""
    return A.conversation_sizes(landing(spark, data_dir))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its PageRank over replies and mentions, and how many accounts link to it."""
    return score_accounts(landing(spark, data_dir))


def hashtag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose stored hashtags disagree with the extraction rule."""
    return A.hashtag_check(landing(spark, data_dir))


def author_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and UTC day, distinct posts and summed peak likes and impressions."""
    return A.author_daily_activity(landing(spark, data_dir))


def username_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts seen under more than one username."""
    return A.username_changes(landing(spark, data_dir))


def media_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media keys attached to more than one post, and whether each is a known media item."""
    return A.media_reuse(landing(spark, data_dir))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every account's profile and the batches they held."""
    return A.user_profile_history(landing(spark, data_dir))


def posts_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its author's profile as it was when the post was collected."""
    return activity.posts_with_profiles(landing(spark, data_dir))


def posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts split into sittings at pauses of half an hour."""
    return activity.posting_sessions(landing(spark, data_dir))


def likes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likes of every post by its age in hours."""
    return activity.likes_by_age(landing(spark, data_dir))


def hashtag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that are used together, and how strongly some suggest another."""
    return trends.hashtag_rules(landing(spark, data_dir))


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag was suddenly used far more than usual."""
    return trends.hashtag_bursts(landing(spark, data_dir))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag, when and in which post it first appeared, and its distinct posts."""
    return A.hashtag_first_seen(landing(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and depth of every landed post's reply chain."""
    return resolve_threads(landing(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

_PEAKS_SQL = """
peaks AS (SELECT id,
  coalesce(max(public_metrics_like_count), 0) AS likes,
  coalesce(max(public_metrics_retweet_count), 0) AS retweets,
  coalesce(max(public_metrics_reply_count), 0) AS replies,
  coalesce(max(public_metrics_quote_count), 0) AS quotes,
  coalesce(max(public_metrics_impression_count), 0) AS impressions
  FROM landing_posts WHERE id IS NOT NULL GROUP BY id)"""

TRENDING_HASHTAGS_DAILY_SQL = """
WITH pairs AS (SELECT DISTINCT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(hashtags) AS hashtag
               FROM landing_posts WHERE id IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS posts FROM pairs GROUP BY day, hashtag),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS INTEGER) AS rank,
      hashtag, posts FROM c)
SELECT day, rank, hashtag, posts FROM r WHERE rank <= 5"""

ENGAGEMENT_BY_HASHTAG_SQL = f"""
WITH {_PEAKS_SQL},
tags AS (SELECT DISTINCT id, unnest(hashtags) AS hashtag FROM landing_posts WHERE id IS NOT NULL)
SELECT hashtag, count(*) AS posts, CAST(sum(likes) AS BIGINT) AS likes,
  CAST(sum(retweets) AS BIGINT) AS retweets, CAST(sum(replies) AS BIGINT) AS replies,
  CAST(sum(quotes) AS BIGINT) AS quotes, CAST(sum(impressions) AS BIGINT) AS impressions
FROM tags JOIN peaks USING (id) GROUP BY hashtag"""

USER_ENGAGEMENT_TOTALS_SQL = f"""
WITH {_PEAKS_SQL},
authored AS (SELECT author_id, id, max(created_at) AS created_at FROM landing_posts
             WHERE author_id IS NOT NULL AND id IS NOT NULL GROUP BY author_id, id)
SELECT author_id, count(*) AS posts, CAST(sum(likes) AS BIGINT) AS likes,
  CAST(sum(retweets) AS BIGINT) AS retweets, CAST(sum(impressions) AS BIGINT) AS impressions,
  max(created_at) AS last_post_at
FROM authored JOIN peaks USING (id) GROUP BY author_id"""

POSTS_PER_HOUR_SQL = """
SELECT year, month, day, hour, count(*) AS rows, count(DISTINCT id) AS posts,
  CAST(sum(CASE WHEN TIMESTAMPTZ '2024-03-04 00:00:00+00' + (batch_id - 1) * INTERVAL 5 MINUTE
                     > created_at + INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM landing_posts GROUP BY year, month, day, hour"""

REDELIVERED_POSTS_SQL = """
SELECT id, count(*) AS deliveries,
  count(DISTINCT struct_pack(a := public_metrics_retweet_count, b := public_metrics_reply_count,
    c := public_metrics_like_count, d := public_metrics_quote_count, e := public_metrics_impression_count)) AS versions,
  min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM landing_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

USER_TIER_CHANGES_SQL = """
WITH t AS (SELECT user_id, user_public_metrics_followers_count AS f,
  CASE WHEN user_public_metrics_followers_count > 5000 THEN 'High'
       WHEN user_public_metrics_followers_count >= 1000 THEN 'Middle' ELSE 'Low' END AS tier
  FROM landing_posts WHERE user_id IS NOT NULL),
g AS (SELECT user_id, list(DISTINCT tier) AS seen, min(f) AS min_followers, max(f) AS max_followers
      FROM t GROUP BY user_id HAVING count(DISTINCT tier) >= 2)
SELECT user_id, list_filter(['High', 'Middle', 'Low'], lambda x: list_contains(seen, x)) AS tiers,
  min_followers, max_followers FROM g"""

POSTS_BY_COUNTRY_SQL = """
WITH r AS (SELECT CASE WHEN place_country IN ('NaN', 'null') THEN NULL ELSE place_country END AS place_country,
  id, CASE WHEN place_id IN ('NaN', 'null') THEN NULL ELSE place_id END AS place_id FROM landing_posts)
SELECT place_country, count(DISTINCT id) AS posts, count(DISTINCT place_id) AS places
FROM r WHERE place_country IS NOT NULL GROUP BY place_country"""

LANGUAGE_MIX_SQL = """
SELECT lang, count(DISTINCT id) AS posts FROM landing_posts GROUP BY lang"""

MENTION_COUNTS_SQL = """
WITH m AS (SELECT id, unnest(entities_mentions) AS m FROM landing_posts),
p AS (SELECT DISTINCT m['username'] AS username, id FROM m
      WHERE m['username'] IS NOT NULL AND id IS NOT NULL)
SELECT username, count(*) AS posts FROM p GROUP BY username"""

REFERENCE_COUNTS_SQL = """
WITH r AS (SELECT id, unnest(referenced_tweets) AS r FROM landing_posts),
p AS (SELECT DISTINCT r['id'] AS referenced_id, r['type'] AS type, id FROM r
      WHERE r['id'] IS NOT NULL AND r['type'] IS NOT NULL AND id IS NOT NULL)
SELECT referenced_id, type, count(*) AS posts FROM p GROUP BY referenced_id, type"""

EDITED_POSTS_SQL = """
WITH h AS (SELECT id, arg_max(edit_history_tweet_ids,
             (len(edit_history_tweet_ids), -TRY_CAST(edit_history_tweet_ids[1] AS DECIMAL(38,0)))) AS hist
           FROM landing_posts WHERE edit_history_tweet_ids IS NOT NULL AND id IS NOT NULL GROUP BY id)
SELECT id, CAST(len(hist) AS INTEGER) AS versions, hist[1] AS original_id FROM h WHERE len(hist) > 1"""

CONVERSATION_SIZES_SQL = """
SELECT conversation_id, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM landing_posts WHERE conversation_id IS NOT NULL GROUP BY conversation_id
HAVING count(DISTINCT id) >= 2"""

REPLY_THREADS_SQL = """
WITH RECURSIVE p AS (
  SELECT id, min(list_filter(referenced_tweets, lambda r: r['type'] = 'replied_to')[1]['id']) AS parent
  FROM landing_posts WHERE id IS NOT NULL GROUP BY id),
e AS (SELECT p.id, CASE WHEN p.parent IN (SELECT id FROM p) THEN p.parent END AS parent FROM p),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM e
  UNION ALL
  SELECT w.id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.id = w.cur WHERE e.parent IS NOT NULL)
SELECT w.id, w.cur AS root_id, CAST(w.depth AS INTEGER) AS depth
FROM walk w JOIN e ON e.id = w.cur WHERE e.parent IS NULL"""

# The extraction rule without look-behind: a '#' right after a word
# character is first turned into a space, then every '#' with its run of
# word characters is taken, and runs without an ASCII letter are dropped.
HASHTAG_CHECK_SQL = r"""
WITH x AS (
  SELECT id, hashtags AS stored,
    list_filter(regexp_extract_all(regexp_replace(coalesce(text, ''), '([\p{L}\p{N}_])#', '\1 ', 'g'),
                                   '#[\p{L}\p{N}_]+'),
                lambda h: regexp_matches(h, '[a-zA-Z]')) AS extracted
  FROM landing_posts)
SELECT id, stored, min(extracted) AS extracted FROM x
WHERE stored IS NULL OR stored <> extracted GROUP BY id, stored"""

AUTHOR_DAILY_ACTIVITY_SQL = f"""
WITH {_PEAKS_SQL},
authored AS (SELECT DISTINCT author_id, id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
             FROM landing_posts WHERE author_id IS NOT NULL AND id IS NOT NULL)
SELECT author_id, day, count(*) AS posts, CAST(sum(likes) AS BIGINT) AS likes,
  CAST(sum(impressions) AS BIGINT) AS impressions
FROM authored JOIN peaks USING (id) GROUP BY author_id, day"""

USERNAME_CHANGES_SQL = """
WITH n AS (SELECT user_id, user_username, created_at FROM landing_posts
           WHERE user_id IS NOT NULL AND user_username IS NOT NULL),
g AS (SELECT user_id, count(DISTINCT user_username) AS names,
        min((created_at, user_username)) AS f, max((created_at, user_username)) AS l
      FROM n GROUP BY user_id HAVING count(DISTINCT user_username) > 1)
SELECT user_id, names, f[2] AS first_username, l[2] AS last_username,
  f[1] AS first_seen, l[1] AS last_seen FROM g"""

MEDIA_REUSE_SQL = """
WITH pairs AS (SELECT DISTINCT unnest(attachments_media_keys) AS media_key, id FROM landing_posts
               WHERE id IS NOT NULL),
shared AS (SELECT media_key, count(*) AS posts FROM pairs WHERE media_key IS NOT NULL
           GROUP BY media_key HAVING count(*) > 1),
known AS (SELECT DISTINCT media_media_key AS media_key FROM landing_posts
          WHERE media_media_key IS NOT NULL AND media_media_key NOT IN ('NaN', 'null'))
SELECT s.media_key, s.posts, s.media_key IN (SELECT media_key FROM known) AS known FROM shared s"""

HASHTAG_FIRST_SEEN_SQL = """
WITH pairs AS (SELECT h AS hashtag, id, min(created_at) AS created_at
               FROM (SELECT unnest(hashtags) AS h, id, created_at FROM landing_posts WHERE id IS NOT NULL)
               GROUP BY h, id),
g AS (SELECT hashtag, min((created_at, id)) AS f, count(*) AS posts FROM pairs GROUP BY hashtag)
SELECT hashtag, f[1] AS first_at, date_trunc('hour', f[1]) AS first_hour, f[2] AS first_post_id, posts FROM g"""

USER_PROFILE_HISTORY_SQL = """
WITH merged AS (SELECT user_id, batch_id, max(user_username) AS username, max(user_name) AS name,
    max(user_description) AS profile_description, max(user_location) AS location,
    max(user_protected) AS protected, max(user_verified) AS verified,
    CASE WHEN max(user_public_metrics_followers_count) > 5000 THEN 'High'
         WHEN max(user_public_metrics_followers_count) >= 1000 THEN 'Middle' ELSE 'Low' END AS user_popularity
  FROM landing_posts WHERE user_id IS NOT NULL GROUP BY user_id, batch_id),
rows AS (SELECT *, (username, name, profile_description, location, protected, verified, user_popularity) AS state
         FROM merged),
steps AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS nth FROM rows
          WINDOW w AS (PARTITION BY user_id ORDER BY batch_id))
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, username, name, profile_description, location,
  protected, verified, user_popularity, batch_id AS from_batch, lead(batch_id) OVER w AS until_batch
FROM steps WHERE nth = 1 OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY user_id ORDER BY batch_id)"""
