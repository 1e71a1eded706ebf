"""The Spark hashtag rule against a plain Python scan of the same rule, on
generated text mixing ASCII, accented and non-Latin letters, digits,
underscores, combining marks, emoji and '#'."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.text import extract_hashtags
from tests.brute import hashtags

ALPHABET = list("aZ9_#é日́ -.\n") + ["😀", "ß", "Ω", "٣"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=300, max_size=300))
def test_extraction_matches_python_scan(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.h) for r in df.select("i", extract_hashtags(F.col("t")).alias("h")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == hashtags(t), (t, got[i], hashtags(t))
