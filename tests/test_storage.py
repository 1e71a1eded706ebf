import pytest

from postlens.plans import storage as S
from tests.conftest import data_dir


def test_pruned_read_scans_only_chosen_hours(spark, tmp_path):
    from postlens.plans.inputs import landing
    from postlens.sources.landing import read_landing, write_landing
    path = str(tmp_path / "landing")
    write_landing(landing(spark, data_dir("sf0.001")), path)
    df = read_landing(spark, path, S.CHOSEN_HOURS)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "hour" in filters[0] and "(day" in filters[0]
    assert df.count() == df.where("year = 2024 AND month = 3 AND day = 8 AND hour BETWEEN 9 AND 11").count()


def test_reset_keeps_external_files(spark):
    rows = {r.table_name: r for r in S.reset_tables(spark, data_dir("sf0.001")).collect()}
    assert rows["landing"].rows_after == 0
    assert all(rows[d].files_kept for d in ("dim_post", "dim_user", "dim_place", "dim_media"))
