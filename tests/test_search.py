import pytest

from postlens.plans import search as S
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (S.search_posts, S.SEARCH_POSTS_SQL),
    (S.recent_posts, S.RECENT_POSTS_SQL),
    (S.cap_per_term, S.CAP_PER_TERM_SQL),
    (S.fetch_round, S.FETCH_ROUND_SQL),
    (S.posts_by_term_daily, S.POSTS_BY_TERM_DAILY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), sql, folder)


def test_whole_word_match(spark):
    from postlens.operators.search import search_posts
    import datetime as dt
    t = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    posts = spark.createDataFrame([
        ("1", "en", ["#x"], "I love #Sport!", t),
        ("2", "en", ["#x"], "sports day", t),
        ("3", "en", ["#x"], "SPORT_fans", t),
        ("4", "fr", ["#x"], "sport", t),
        ("5", "en", [], "sport", t),
        ("6", "en", ["#x"], "e-Sport, Learn.", t),
    ], "id string, lang string, hashtags array<string>, text string, created_at timestamp")
    terms = spark.createDataFrame([("Sport", True), ("Learn", True), ("Fun", False)], "term string, active boolean")
    got = sorted((r.term, r.id) for r in search_posts(posts, terms).collect())
    assert got == [("Learn", "6"), ("Sport", "1"), ("Sport", "6")]
