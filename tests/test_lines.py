"""Made-up lines on both sides of what the ingest accepts."""
import time

import pytest
from pyspark.sql import functions as F

from postlens.functions.values import to_string_maps
from postlens.operators.sentiment import word_scores
from postlens.operators.threads import reply_threads

POST = '{"id": "1", "created_at": "%s"}'
GOOD = POST % "2024-03-04T10:00:00.000Z"
LINES = {
    GOOD: True, f"  {GOOD} ": True,
    POST % "2024-03-04T10:00Z": True, POST % "2024-03-04T10:00:00.123456789Z": True,
    POST % "2024-03-04T10:00:00+05:30": True,
    POST % "2024-02-30T10:00:00Z": False, POST % "2024-03-04": False,
    GOOD + "]": False, GOOD + "] garbage": False, GOOD + GOOD: False, f"{GOOD},{GOOD}": False, GOOD[:-1]: False,
    "x" + GOOD: False, GOOD.replace('"', "'"): False, GOOD[:-1] + ', "n": NaN}': False,
    "": False, " ": False, f"[{GOOD}]": False, '{"error": 1}' + GOOD: False, "null": False, "{}": False,
}


def test_literal_elements(spark):
    texts = ["{'id': None, 'type': 'quoted'}", '{"id": "5"}', "{'a': True, 'b': 3}", "no object"]
    row = spark.createDataFrame([(texts,)], "e array<string>").select(to_string_maps(F.col("e"))).first()[0]
    assert row[:3] == [{"id": None, "type": "quoted"}, {"id": "5"}, {"a": "true", "b": "3"}]


def test_sentiment_time_follows_text_length(spark):
    def seconds(words):
        texts = spark.createDataFrame([("good word not bad " * (words // 4),)] * 4, "text string")
        start = time.time()
        texts.select(F.aggregate(word_scores(F.col("text")), F.lit(0), lambda a, b: a + b)).collect()
        return time.time() - start

    seconds(400)
    assert seconds(16_000) < 10 * seconds(4_000) + 1


@pytest.mark.parametrize("start", [1, 100])
def test_posts_leading_into_a_loop(spark, start):
    parents = {start: 7, 7: 8, 8: 9, 9: 7, 20: None, 21: 20, 22: 21, 23: 22, 24: 23, 25: 24}
    rows = [(str(k), None if p is None else [{"type": "replied_to", "id": str(p)}]) for k, p in parents.items()]
    landing = spark.createDataFrame(rows, "id string, referenced_tweets array<map<string,string>>")
    found = {int(r["id"]): (r["root_id"], r["depth"]) for r in reply_threads(landing).collect()}
    assert found == {start: ("7", 1), 7: ("7", 0), 8: ("7", 2), 9: ("7", 1)} | {
        20 + d: ("20", d) for d in range(6)}
