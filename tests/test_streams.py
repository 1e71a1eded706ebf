from collections import Counter
from tests.conftest import data_dir
from tests.oracle import norm


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_refresh_is_safe_to_rerun(spark):
    from postlens.plans.warehouse import new_warehouse
    from postlens.plans.inputs import landing
    from postlens.streaming.warehouse import WarehouseRefresh
    wh = new_warehouse(spark, "refresh_rerun")
    refresh = WarehouseRefresh(wh)
    rows_ = landing(spark, data_dir("sf0.001"))
    first = refresh.load(rows_)
    again = refresh.load(rows_)
    assert first["dim_post"] > 0
    for table in ("dim_post", "dim_user", "dim_place", "dim_media", "fact_post_engagement", "fact_user_activity"):
        assert again[table] == 0, table
    assert again["fact_totals"] == 1
    assert wh.table("fact_totals").count() == 2
