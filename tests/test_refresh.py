import pytest
from pyspark.sql import functions as F

from postlens.operators import facts, insights
from postlens.operators.dimensions import DIMENSIONS as DIMS
from postlens.operators.dimensions import distinct_by_hour
from postlens.operators.joins import new_rows_by_key
from postlens.plans import dashboard
from postlens.plans.inputs import landing
from postlens.plans.warehouse import new_warehouse
from postlens.streaming.warehouse import INSIGHTS, WarehouseRefresh, load_late_posts
from tests.conftest import data_dir

DIMENSIONS = ("dim_post", "dim_user", "dim_place", "dim_media")


def test_distinct_rows_lie_together_by_hour(spark):
    given = [(f"k{i % 40}", 2024, 3, 4, i % 2) for i in range(200)] + [("late", None, None, None, None)] * 2
    rows = spark.createDataFrame(given, "key string, year int, month int, day int, hour int")
    for size, most in ((500_000, 1), (50, 2)):
        found = distinct_by_hour(rows, "key", rows, size)
        assert found.columns == rows.columns
        assert sorted(map(tuple, found.collect()), key=str) == sorted(set(given), key=str)
        tasks = found.select("hour", F.spark_partition_id().alias("task")).groupBy("hour").agg(F.countDistinct("task").alias("tasks"))
        assert all(r["tasks"] <= most for r in tasks.collect())


def test_a_load_stores_few_files_an_hour(spark):
    wh = new_warehouse(spark, "few_files")
    rows = landing(spark, data_dir())
    load_late_posts(rows, wh, "first")
    stored = wh.table("dim_post")
    assert stored.select(F.input_file_name()).distinct().count() == stored.select("year", "month", "day", "hour").distinct().count()


def test_a_pass_caches_no_lists_that_it_does_not_store(spark, monkeypatch):
    seen, refresh = [], WarehouseRefresh(new_warehouse(spark, "cached"))
    monkeypatch.setattr(refresh, "load", lambda rows, pass_id: seen.append((rows.is_cached, set(rows.columns))))
    refresh.process(landing(spark, data_dir()), 0)
    [(cached, columns)] = seen
    assert cached and not columns & {"referenced_tweets", "entities_mentions"}


def test_repeated_passes(spark):
    wh = new_warehouse(spark, "repeat")
    refresh = WarehouseRefresh(wh, "checkpoint")
    rows = landing(spark, data_dir()).where("hour < 10")
    first = refresh.load(rows, "pass-1")
    assert first["fact_user_posts"] == wh.table("fact_user_posts").count() == first_ids(rows)
    # The same pass again, as after a failure before its end was recorded.
    again = refresh.load(rows, "pass-1")
    assert not any(again[t] for t in (*DIMENSIONS, "fact_post_engagement", "fact_user_activity", "fact_totals"))
    assert wh.table("fact_totals").count() == 1
    assert wh.table("fact_user_posts").count() == first["fact_user_posts"]
    # A new pass over rows that are all stored.
    idle = refresh.load(rows, "pass-2")
    assert idle.pop("fact_totals") == 1 and not any(idle.values())
    assert refresh.dashboard.figures().where("insight = 'popularity_counts'").count() == first["popularity_counts"]
    assert set(INSIGHTS) <= idle.keys()


def first_ids(rows):
    return rows.select("id").distinct().count()


def full_dashboard(dims):
    """All figures computed from whole dimensions."""
    totals = facts.fact_totals(*(dims[f"dim_{d}"] for d in ("post", "user", "media", "place"))).first().asDict()
    found = {("build_fact_totals", m, n) for m, n in totals.items()}
    for name, table in (("top_hashtags", "dim_post"), ("top_users", "dim_user"), ("posts_by_weekday", "dim_post"),
                        ("media_type_counts", "dim_media"), ("popularity_counts", "dim_user")):
        found |= {(name, *tuple(r)[-2:]) for r in getattr(insights, name)(dims[table]).collect()}
    return found


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_dashboard_equals_full_computation_after_every_pass(spark, sf):
    rows = landing(spark, data_dir(sf))
    shown = {}
    for r in dashboard.live_dashboard(spark, data_dir(sf)).collect():
        shown.setdefault(r["pass_no"], []).append(tuple(r)[1:])
    dims = {}
    for number, part in enumerate(dashboard.weekly_passes(rows), 1):
        for name, (build, _) in DIMS.items():
            new = build(part, existing=dims.get(name))
            dims[name] = (dims[name].unionByName(new) if name in dims else new).checkpoint()
        assert len(shown[number]) == len(set(shown[number])) and set(shown[number]) == full_dashboard(dims)
    assert sorted(shown[4]) == sorted(shown[3])


def test_pass_that_failed_on_the_way_is_completed(spark, monkeypatch):
    wh, parts = new_warehouse(spark, "failing"), dashboard.weekly_passes(landing(spark, data_dir()))
    refresh = WarehouseRefresh(wh)
    refresh.load(parts[0], "pass-1")
    publish = wh.publish

    def fail(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(wh, "publish", fail)
    with pytest.raises(OSError):
        refresh.load(parts[1], "pass-2")
    monkeypatch.setattr(wh, "publish", publish)
    refresh.load(parts[1], "pass-2")
    refresh.load(parts[1], "pass-2")
    found = refresh.dashboard.figures().collect()
    assert {tuple(r) for r in found} == full_dashboard({name: wh.table(name) for name in DIMS})
    assert wh.table("fact_totals").count() == 2


def test_lookups_do_not_shuffle_stored_rows(spark):
    wh = new_warehouse(spark, "buckets", ["fact_post_engagement"])
    row = "SELECT CAST(id AS STRING) AS tweet_id, id AS like_count FROM range({})"
    columns = wh.table("fact_post_engagement").schema
    stored, more = (spark.createDataFrame([], columns).unionByName(spark.sql(row.format(n)), allowMissingColumns=True)
                    for n in (50, 60))
    wh.insert("fact_post_engagement", stored)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = new_rows_by_key(more, wh.table("fact_post_engagement"), "tweet_id")
        assert new.count() == 10
        plan = new._jdf.queryExecution().sparkPlan().toString() + new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = plan.index("Bucketed: true")
    assert plan[:scan].count("Exchange hashpartitioning") <= 1
