from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import upkeep
from postlens.operators.influence import account_influence, attention_links
from postlens.plans.inputs import landing
from postlens.plans.storage import repair_legacy_landing
from postlens.plans.warehouse import new_warehouse
from postlens.schemas import LANDING, LANDING_COLUMNS
from postlens.streaming.warehouse import WarehouseRefresh
from tests.brute import hashtags
from tests.conftest import data_dir
from tests.oracle import norm


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.select(*LANDING_COLUMNS).collect())


def repaired(row):
    row = row.asDict()
    for c in row:
        if c.startswith(("media_", "place_")) and row[c] in ("NaN", "null"):
            row[c] = None
    if row["hashtags"] is None:
        row["hashtags"] = hashtags(row["text"] or "")
    for c in ("attachments_media_keys", "referenced_tweets", "entities_mentions"):
        row[c] = row[c] or []
    return tuple(norm(v) for v in row.values())


def test_repaired_rows(spark):
    folder = data_dir("odd")
    found = repair_legacy_landing(spark, folder)
    assert rows(found) == Counter(map(repaired, landing(spark, folder).collect()))
    assert rows(upkeep.repair_landing(found)) == rows(found)


def test_erased_accounts_leave_landing_and_warehouse(spark, tmp_path):
    # Made-up deliveries: account 1 is public at first, then protected; one of
    # its posts has no looked-up author; account 2 mentions it.
    def post(id, author, user, protected=False, media=None, hour=1):
        return {"id": id, "author_id": author, "user_id": user, "user_protected": protected, "batch_id": 1,
                "media_media_key": media, "attachments_media_keys": [media] if media else [],
                "created_at": f"2024-03-04T0{hour}:00:00Z", "entities_mentions": [{"id": "1"}], "hour": hour}

    given = [post("a", "1", "1", media="m1"), post("b", "1", None), post("c", "1", "1", True, hour=2),
             post("d", "2", "2", media="m2"), post("e", None, None), post("f", None, "1"), post("g", "2", "2")]
    made = spark.createDataFrame([tuple(p.values()) for p in given],
                                 "id string, author_id string, user_id string, user_protected boolean, batch_id int, "
                                 "media_media_key string, attachments_media_keys array<string>, created_at string, "
                                 "entities_mentions array<map<string,string>>, hour int").withColumns(
        {"created_at": F.to_timestamp("created_at"), "year": F.lit(2024), "month": F.lit(3), "day": F.lit(4)})
    posts = spark.createDataFrame([], LANDING).unionByName(made, allowMissingColumns=True).checkpoint()
    stored, left = new_warehouse(spark, "erase_test"), new_warehouse(spark, "erased_test")
    WarehouseRefresh(stored).load(posts)
    kept = upkeep.erase_accounts(posts, stored, str(tmp_path / "landing"), left)
    assert sorted(r["id"] for r in kept.collect()) == ["d", "e", "g"]

    def keys(table, key):
        return sorted(r[0] for r in left.table(table).select(key).distinct().collect())

    for table in ("dim_post", "fact_post_engagement", "fact_user_posts"):
        assert keys(table, "tweet_id") == ["d", "e", "g"], table
    assert keys("dim_user", "user_id") == keys("fact_user_activity", "user_id") == ["2"]
    assert keys("dim_media", "media_id") == ["m2"]
    assert left.table("fact_totals").count() == 1
    assert rows(upkeep.without_accounts(kept, upkeep.protected_accounts(kept))) == rows(kept)


def test_few_erased_accounts_do_not_shuffle_the_landing_rows(spark):
    posts = landing(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        accounts = upkeep.stored_ids(upkeep.protected_accounts(posts))
        plan = upkeep.without_accounts(posts, accounts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def exact_scores(links):
    ids = sorted({a for link in links for a in link})
    at, n = {a: i for i, a in enumerate(ids)}, len(ids)
    step = np.zeros((n, n))
    for src, dst in links:
        step[at[dst], at[src]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n)).tolist()))


def test_influence_solves_the_equations(spark):
    posts = landing(spark, data_dir("odd"))
    links = [tuple(r) for r in attention_links(posts).collect()]
    want, got = exact_scores(links), {r["account_id"]: r for r in account_influence(posts).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[a]["score"] / want[a] - 1) < 1e-3 for a in want)
    linked_by = Counter(dst for _, dst in links)
    assert all(got[a]["linked_by"] == linked_by[a] for a in want)


def test_influence_ignores_repeats_nulls_and_self_links(spark):
    # Made-up posts: a and b name each other, c names a twice and itself.
    posts = [("a", "b", None), ("b", None, [{"id": "a"}, {"id": None}]), ("c", "a", [{"id": "a"}, {"id": "c"}]),
             ("c", "a", []), (None, "d", []), ("e", None, None)]
    schema = "author_id string, in_reply_to_user_id string, entities_mentions array<map<string,string>>"
    found = {r["account_id"]: r for r in account_influence(spark.createDataFrame(posts, schema)).collect()}
    want = exact_scores([("a", "b"), ("b", "a"), ("c", "a")])
    assert {a: r["linked_by"] for a, r in found.items()} == {"a": 2, "b": 1, "c": 0}
    assert all(abs(r["score"] / want[a] - 1) < 1e-3 for a, r in found.items())
    assert account_influence(spark.createDataFrame([], schema)).count() == 0
