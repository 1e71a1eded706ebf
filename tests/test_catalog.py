from pyspark.sql import functions as F

from postlens.operators import dimensions as D
from postlens.plans.inputs import landing
from postlens.session import run_dir
from postlens.sources import catalog
from tests.conftest import data_dir


def test_describe_query_and_reset(spark):
    root = run_dir(spark, "catalog_test")
    wh = catalog.create_warehouse(spark, root, "postlens_catalog_test")
    rows = landing(spark, data_dir("sf0.001"))
    wh.insert("dim_media", D.dim_media(rows))
    described = {r.col_name for r in catalog.describe_table(spark, wh.name("dim_media")).collect()}
    assert {"media_id", "media_type", "year", "hour"} <= described
    out = catalog.query_tables(
        spark, "SELECT media_type, count(*) AS n FROM m GROUP BY media_type", m=wh.table("dim_media"))
    assert out.agg(F.sum("n")).first()[0] == wh.table("dim_media").count()
    managed = wh.name("landing_copy")
    rows.write.format("parquet").saveAsTable(managed)
    catalog.reset_table(spark, managed)
    assert spark.table(managed).count() == 0
    before = wh.table("dim_media").count()
    catalog.reset_table(spark, wh.name("dim_media"), drop=True)
    assert spark.read.parquet(wh.location("dim_media")).count() == before
    # Re-creating the table over the kept files and recovering partitions
    # makes the rows visible again.
    wh.create(["dim_media"])
    catalog.recover_partitions(spark, wh.name("dim_media"))
    assert wh.table("dim_media").count() == before
