from postlens.operators.records import conform_schema
from postlens.schemas import LANDING_RECORD


def test_conform_drops_extras_and_fills_missing(spark):
    df = spark.createDataFrame([("1", "x", "5")], "id string, extra string, batch_id string")
    out = conform_schema(df, LANDING_RECORD)
    row = out.first()
    assert len(out.columns) == 44 and row.id == "1" and row.batch_id == 5 and row.text is None
