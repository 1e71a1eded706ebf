from collections import Counter

import pytest

from postlens.plans import pages as P
from tests import brute
from tests.conftest import data_dir
from tests.oracle import norm

CASES = [
    (P.page_posts, brute.page_posts),
    (P.page_users, brute.page_users),
    (P.page_media, brute.page_media),
    (P.page_places, brute.page_places),
    (P.enrich_search_pages, brute.enrich),
    (P.duplicate_pages, brute.duplicate_pages),
    (P.page_lookup_misses, brute.lookup_misses),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force(spark, job, expected, sf):
    folder = data_dir(sf)
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, folder).collect())
    want = Counter(tuple(norm(v) for v in r) for r in expected(folder))
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_json_lines_round_trip(spark):
    folder = data_dir("sf0.01")
    back = P.json_lines_roundtrip(spark, folder)
    enriched = P.enrich_search_pages(spark, folder).drop("page_id").select(
        "id", "author_id", "created_at", "batch_id", "hashtags", "media_key")
    def rows(df):
        return Counter(tuple(norm(v) for v in r) for r in df.collect())

    assert back.count() == enriched.count()
    assert rows(back) == rows(enriched)


def test_hashtag_edge_cases(spark):
    from pyspark.sql import functions as F
    from postlens.functions.text import extract_hashtags
    cases = {
        "go #AI #ai #AI": ["#AI", "#ai", "#AI"],
        "#2024 #5G #a_1 #_": ["#5G", "#a_1"],
        "a#b ##x (#y)": ["#x", "#y"],
        "#a#b": ["#a"],
        "#café #日本 #日本go é#no": ["#café", "#日本go"],
        "none": [],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.h for r in df.select("t", extract_hashtags(F.col("t")).alias("h")).collect()}
    assert got == cases
    assert {k: brute.hashtags(k) for k in cases} == cases
