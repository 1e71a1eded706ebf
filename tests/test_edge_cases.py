"""Hand-written rows for the decisions behind the dimensions, facts and
ingest.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from postlens.functions.tiers import popularity_tier
from postlens.functions.time import is_weekend
from postlens.operators import dimensions as D
from postlens.operators import facts as Fa
from postlens.operators import insights as I
from postlens.schemas import LANDING, LANDING_COLUMNS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 5, 10, 0, tzinfo=UTC)


def land(spark, *rows):
    """Landing rows from partial dicts; unspecified fields are null."""
    full = []
    for r in rows:
        r = dict(r)
        ts = r.setdefault("created_at", T0)
        r.setdefault("batch_id", 1)
        r.update(year=ts.year, month=ts.month, day=ts.day, hour=ts.hour)
        full.append(tuple(r.get(c) for c in LANDING_COLUMNS))
    return spark.createDataFrame(full, LANDING)


def test_popularity_tier_boundaries(spark):
    df = spark.createDataFrame([(None,), (999,), (1000,), (5000,), (5001,)], "f long")
    got = [r.t for r in df.select(popularity_tier(F.col("f")).alias("t")).collect()]
    assert got == ["Low", "Low", "Middle", "Middle", "High"]


def test_weekend_is_friday_and_saturday(spark):
    days = [dt.datetime(2024, 1, d, 12, tzinfo=UTC) for d in (5, 6, 7)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp")
    assert [r.w for r in df.select(is_weekend(F.col("t")).alias("w")).collect()] == [True, True, False]


def test_versions_within_and_across_loads(spark):
    one = {"id": "1", "public_metrics_like_count": 1}
    two = {"id": "1", "public_metrics_like_count": 2}
    assert D.dim_post(land(spark, one, one)).count() == 1
    assert D.dim_post(land(spark, one, two)).count() == 2
    first = D.dim_post(land(spark, one))
    second = D.dim_post(land(spark, two), existing=first)
    assert second.count() == 0


def test_user_in_two_tiers_counts_in_both(spark):
    rows = land(spark,
                {"id": "p1", "author_id": "u", "user_id": "u", "user_public_metrics_followers_count": 900},
                {"id": "p2", "author_id": "u", "user_id": "u", "user_public_metrics_followers_count": 1100,
                 "created_at": T0 + dt.timedelta(hours=1)})
    users = D.dim_user(rows)
    assert users.count() == 2
    t = Fa.fact_totals(D.dim_post(rows), users, D.dim_media(rows), D.dim_place(rows)).first()
    assert (t.low_popularity_user_count, t.middle_popularity_user_count) == (1, 1)


def test_media_counts_follow_known_media(spark):
    p = {"id": "p", "author_id": "u", "user_id": "u", "attachments_media_keys": ["m1", "m2"],
         "media_media_key": "m1", "media_type": "photo"}
    rows = land(spark, p)
    posts, users, media = D.dim_post(rows), D.dim_user(rows), D.dim_media(rows)
    assert Fa.fact_post_engagement(posts).first().media_count == 2
    assert Fa.fact_user_posts(posts, users, media).first().num_media == 1
    other = {"id": "q", "attachments_media_keys": ["m2"], "media_media_key": "m2", "media_type": "video"}
    rows = land(spark, p, other)
    per_post = {r.tweet_id: r for r in Fa.fact_user_posts(D.dim_post(rows), D.dim_user(rows), D.dim_media(rows)).collect()}
    assert per_post["p"].num_media == 2


def test_missing_author_and_null_reply_setting(spark):
    rows = land(spark, {"id": "p", "author_id": "ghost"}, {"id": "q", "reply_settings": "following"})
    per_post = {r.tweet_id: r for r in Fa.fact_user_posts(D.dim_post(rows), D.dim_user(rows), D.dim_media(rows)).collect()}
    assert per_post["p"].user_id is None
    t = Fa.fact_totals(D.dim_post(rows), D.dim_user(rows), D.dim_media(rows), D.dim_place(rows)).first()
    assert t.limited_reply_tweet_count == 1


def test_placeholders_and_empty_dimensions(spark):
    rows = land(spark, {"id": "p", "media_media_key": "NaN", "media_type": "NaN", "place_id": "null"})
    assert D.dim_media(rows).count() == 0 and D.dim_place(rows).count() == 0
    empty = land(spark)
    t = Fa.fact_totals(D.dim_post(empty), D.dim_user(empty), D.dim_media(empty), D.dim_place(empty)).first()
    assert all(v == 0 for v in t.asDict().values())
    assert I.top_hashtags(D.dim_post(empty)).count() == 0


def test_top_k_ties_keep_smaller_string(spark):
    tags = [["#a%02d" % i] * (20 - i) for i in range(9)] + [["#zz"] * 5, ["#yy"] * 5]
    rows = land(spark, *[{"id": str(i), "hashtags": t} for i, t in enumerate(tags)])
    top = I.top_hashtags(D.dim_post(rows)).collect()
    assert [r.hashtag for r in top][-1] == "#yy" and len(top) == 10


def test_media_reuse_counts_distinct_posts(spark):
    from postlens.operators.analytics import media_reuse
    rows = land(spark,
                {"id": "p1", "attachments_media_keys": ["m1", "m2"], "media_media_key": "m1"},
                {"id": "p1", "attachments_media_keys": ["m1", "m2"], "media_media_key": "m1"},
                {"id": "p2", "attachments_media_keys": ["m2", "m1"], "media_media_key": "m2"},
                {"id": "p3", "attachments_media_keys": ["m3"], "media_media_key": "NaN"},
                {"id": "p4", "attachments_media_keys": ["m3"]})
    got = {r.media_key: (r.posts, r.known) for r in media_reuse(rows).collect()}
    assert got == {"m1": (2, True), "m2": (2, True), "m3": (2, False)}


def test_creation_times_in_all_iso_forms(spark):
    from postlens.functions.time import parse_created_at
    at = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)
    half = at + dt.timedelta(seconds=0.5)
    cases = {"2024-03-04T10:00:00Z": at, "2024-03-04T10:00:00.000Z": at, "2024-03-04T10:00Z": at, "2024-03-04T10Z": at,
             "2024-03-04T10:00:00+00": at, "2024-03-04T12:00:00+0200": at, "2024-03-04T04:30:00-05:30": at,
             "2024-03-04T10:00:00,5Z": half, "2024-03-04T10:00:00.500000000Z": half, "2024-03-04T10:00:00": None,
             "2024-02-30T10:00:00Z": None, "2024-03-04T25:00:00Z": None, "2024-03-04T10:00:00.Z": None,
             "2024-03-04 10:00:00Z": None, "2024-03-04T10:00:00+00:00Z": None, "2024-03-04": None, "": None, "soon": None,
             "2024-03-04T10:00:00Z\n": None, None: None}
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    found = df.select("text", F.unix_micros(parse_created_at(F.col("text")))).collect()
    assert dict(map(tuple, found)) == {t: v and round(v.timestamp() * 1e6) for t, v in cases.items()}
