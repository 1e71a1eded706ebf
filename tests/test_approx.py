from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators import dimensions as D
from postlens.operators import facts as Fa
from postlens.plans import approximate as A
from postlens.plans.inputs import landing
from tests.conftest import data_dir


def close(approx, exact, rel=0.05):
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= rel * exact


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_fact_totals_approx_within_five_percent(spark, sf):
    rows = landing(spark, data_dir(sf))
    exact = Fa.fact_totals(D.dim_post(rows), D.dim_user(rows), D.dim_media(rows), D.dim_place(rows)).first()
    approx = A.fact_totals_approx(spark, data_dir(sf)).first()
    for k, v in exact.asDict().items():
        assert close(approx[k], v), (k, approx[k], v)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_hashtag_reach_approx(spark, sf):
    rows = landing(spark, data_dir(sf))
    exact = {r.hashtag: r for r in rows.select("id", "author_id", F.explode("hashtags").alias("hashtag"))
             .groupBy("hashtag").agg(F.count_distinct("author_id").alias("authors"),
                                     F.count_distinct("id").alias("posts")).collect()}
    approx = {r.hashtag: r for r in A.hashtag_reach_approx(spark, data_dir(sf)).collect()}
    assert set(exact) == set(approx)
    for tag, e in exact.items():
        for m in ("authors", "posts"):
            if e[m] <= 100:
                assert approx[tag][m] == e[m]
            assert close(approx[tag][m], e[m])


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_top_hashtags_approx(spark, sf):
    posts = D.dim_post(landing(spark, data_dir(sf)))
    counts = Counter({r.h: r.n for r in posts.select(F.explode("hashtags_list").alias("h"))
                      .groupBy("h").agg(F.count("*").alias("n")).collect()})
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    got = A.top_hashtags_approx(spark, data_dir(sf)).collect()
    assert len(got) == min(10, len(counts))
    names = {r.hashtag for r in got}
    for r in got:
        assert counts[r.hashtag] >= 0.95 * tenth
        assert close(r["count"], counts[r.hashtag])
    assert all(h in names for h, n in counts.items() if n > 1.05 * tenth)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_daily_active_authors_and_quantiles(spark, sf):
    rows = landing(spark, data_dir(sf))
    exact = {r.day: r.n for r in rows.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("author_id").alias("n")).collect()}
    approx = {r.day: r.authors for r in A.daily_active_authors_approx(spark, data_dir(sf)).collect()}
    assert set(exact) == set(approx)
    assert all(close(approx[d], exact[d]) for d in exact)
    likes = {r.id: r.l for r in rows.groupBy("id").agg(F.max("public_metrics_like_count").alias("l")).collect()
             if r.l is not None}
    by_lang = {}
    for r in rows.select("id", "lang").distinct().collect():
        if r.id in likes:
            by_lang.setdefault(r.lang, []).append(likes[r.id])
    for r in A.engagement_quantiles_approx(spark, data_dir(sf)).collect():
        values = sorted(by_lang[r.lang])
        n = len(values)
        assert r.posts == n
        for q, got in ((0.5, r.p50_likes), (0.9, r.p90_likes)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sentiment_matches_word_count(spark):
    import datetime as dt
    import re
    from postlens.operators.sentiment import NEGATIVE_WORDS, NEGATORS, POSITIVE_WORDS, post_sentiment
    t = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    # Made-up posts for the test.
    texts = {"1": "Great demo, love it! #happy", "2": "so slow and broken, sad", "3": "plain words only",
             "4": "good but bad", "5": None, "6": "not good at all", "7": "this isn't bad",
             "8": "never a boring day, great great"}
    df = spark.createDataFrame([(k, v, 1, t) for k, v in texts.items()],
                               "id string, text string, batch_id int, created_at timestamp")
    got = {r.id: r for r in post_sentiment(df).collect()}
    pos_words, neg_words = set(POSITIVE_WORDS), set(NEGATIVE_WORDS)
    for k, text in texts.items():
        words = [w for w in re.split(r"[^\w]+", (text or "").lower()) if w]
        pos = neg = 0
        for i, w in enumerate(words):
            v = 1 if w in pos_words else -1 if w in neg_words else 0
            if any(j >= 0 and words[j] in NEGATORS for j in (i - 1, i - 2)):
                v = -v
            pos += v > 0
            neg += v < 0
        assert (got[k].positive, got[k].negative) == (pos, neg), (k, got[k])
    assert got["1"].label == "positive" and got["2"].label == "negative" and got["3"].label == "neutral"
    assert got["4"].score == 0.0
    assert got["6"].label == "negative" and got["7"].label == "positive" and got["8"].label == "positive"
