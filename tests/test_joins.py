from postlens.operators.facts import fact_user_posts
from postlens.operators.joins import new_rows_by_hour


def test_one_account_with_most_posts(spark):
    # Made-up rows: account "a" wrote nearly all posts.
    posts = spark.createDataFrame(
        [(str(i), "a", ["x"], ["m1", "m2"]) for i in range(500)] + [("p", "b", None, None), ("q", "z", [], ["m3"])],
        "tweet_id string, author_id string, hashtags_list array<string>, media_ids array<string>")
    users = spark.createDataFrame([("a",), ("a",), ("b",)], "user_id string")
    media = spark.createDataFrame([("m1",), ("m1",)], "media_id string")
    rows = {r["tweet_id"]: tuple(r)[1:] for r in fact_user_posts(posts, users, media).collect()}
    assert len(rows) == 502
    assert rows["7"] == ("a", 1, 1) and rows["p"] == ("b", 0, 0) and rows["q"] == (None, 0, 0)


def test_guard_compares_hours_and_keeps_rows_without_one(spark):
    schema = "k string, year int, month int, day int, hour int"
    stored = spark.createDataFrame([("a", 2024, 3, 4, 5)], schema)
    new = spark.createDataFrame([("a", 2024, 3, 4, 5), ("a", 2024, 3, 4, 6), ("a", None, None, None, None)], schema)
    assert sorted(r["hour"] or 0 for r in new_rows_by_hour(new, stored, "k").collect()) == [0, 6]
