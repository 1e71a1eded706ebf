"""Streams that stop and go on: their results equal those of one batch."""

import pytest
from pyspark.sql import functions as F

from postlens.operators.dimensions import post_rows, user_rows
from postlens.plans.inputs import landing, post_lines
from postlens.plans.warehouse import new_warehouse
from postlens.sources.landing import read_landing_stream
from postlens.streaming import hashtags
from postlens.streaming.warehouse import first_batch_versions, stream_dimension_load
from tests.conftest import data_dir
from tests.test_streams import rows


@pytest.fixture(scope="module")
def deliveries(spark):
    """Lines in three deliveries; the last one also repeats earlier lines."""
    lines = post_lines(spark, data_dir())
    third, last = lines.count() // 3, lines.agg(F.max("line_id")).first()[0]
    number = F.least(F.floor(F.col("line_id") / third), F.lit(2))
    parts = [lines.where(number == i) for i in range(3)]
    again = lines.where("line_id % 7 = 0").withColumn("line_id", F.col("line_id") + last + 1)
    return [*parts[:2], parts[2].unionByName(again)]


def test_repeated_and_folded_micro_batches_change_no_count(spark, tmp_path, deliveries):
    plain, folded = (hashtags.HourlyHashtagCounts(spark, str(tmp_path / str(n)), fold=n) for n in (100, 2))
    posts = [hashtags.first_lines(part) for part in deliveries]
    for counts in (plain, folded):
        assert counts.result().count() == 0
        for epoch in (0, 1, 1, 2, 2):
            counts.process(posts[epoch], epoch)
    assert list(folded.stored("total")) == [1] and not plain.stored("total")
    assert rows(folded.result()) == rows(plain.result())
    assert {f.split("/")[-3] for f in folded.result().inputFiles()} == {"total=1", "added=2"}


@pytest.mark.parametrize("table, build, key", [("dim_post", post_rows, "tweet_id"), ("dim_user", user_rows, "user_id")])
def test_dimension_streams_go_on_after_a_restart(spark, tmp_path, table, build, key):
    posts, source = landing(spark, data_dir()).where("hour < 6"), str(tmp_path / "landing")
    middle = posts.select(F.percentile_approx("batch_id", 0.5)).first()[0]
    warehouse = new_warehouse(spark, f"restart_{table}")
    for i, part in enumerate([posts.where(F.col("batch_id") <= middle), posts.where(F.col("batch_id") > middle)]):
        part.coalesce(1).write.parquet(f"{source}/{i}")
        stream_dimension_load(read_landing_stream(spark, f"{source}/*"), warehouse, table, str(tmp_path / "a"),
                              once=True).awaitTermination()
    wanted = first_batch_versions(build(posts, keep=("batch_id",)), key)
    assert wanted.count() and rows(warehouse.table(table).select(wanted.columns)) == rows(wanted)
