"""Catalog tables: the warehouse of four dimensions and four facts, landing
tables, partition recovery, ad hoc SQL, describe and reset.

Tables are Parquet at explicit locations, so the files outlive the catalog
entries and any session can re-register them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schemas import HOUR, LANDING


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, table: str, schema: T.StructType, location: str,
                 partitioned: Iterable[str] = (), bucketed: Iterable[str] = (), buckets: int = 0) -> None:
    """Create a Parquet table at ``location`` if it does not exist."""
    parts, keys = list(partitioned), list(bucketed)
    clause = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
    clause += f" CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS" if keys else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns(schema)}) USING parquet"
        f"{clause} LOCATION '{location}'"
    )


def insert_rows(df: DataFrame, table: str) -> None:
    """Append rows by position, columns taken in the table's order; every
    partition column is dynamic, so rows land in their own hour."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table)


def append_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Create the table on first use (at ``location`` when given), then
    append by column name."""
    writer = df.write.mode("append").format("parquet")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders already on storage."""
    spark.catalog.recoverPartitions(table)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {table}")


def reset_table(spark: SparkSession, table: str, drop: bool = False) -> None:
    """Empty a managed table, or drop a table; dropping an external table
    keeps its files."""
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    else:
        spark.sql(f"TRUNCATE TABLE {table}")


def query_tables(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Run SQL over catalog tables and the given DataFrames, each registered
    as a temporary view under its keyword name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


#: Facts recomputed in full.  The runs of such a fact are stored in the table
#: ``<fact>_runs``; the fact's own name is a view of the newest complete run.
RECOMPUTED = ("fact_user_posts",)
#: Tables that passes look keys up in, with these keys.  Their rows are stored in
#: buckets by key, so a lookup shuffles only the rows of the pass.
BUCKETED = {"fact_post_engagement": ("tweet_id",), "fact_user_activity": ("user_id",), "dashboard_keys": ("kind", "key")}


class Warehouse:
    """The star schema in database ``database`` with data under ``root``:
    four hour-partitioned dimensions, four facts, and the totals history.

    ``buckets`` counts the buckets of tables that are created with some: about one
    for every 200 MB that such a table will hold."""

    def __init__(self, spark: SparkSession, root: str, database: str = "postlens", buckets: int = 8):
        self.spark, self.root, self.database, self.buckets = spark, root.rstrip("/"), database, buckets

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schemas(self) -> dict[str, tuple[T.StructType, list[str]]]:
        from postlens.operators import dimensions as D, facts as fact_ops
        landing = empty(self.spark, LANDING)
        dims = {name: fn(landing) for name, (fn, _) in D.DIMENSIONS.items()}
        out = {name: (df.schema, HOUR) for name, df in dims.items()}
        out["fact_post_engagement"] = (fact_ops.fact_post_engagement(dims["dim_post"]).schema, [])
        out["fact_user_activity"] = (fact_ops.fact_user_activity(dims["dim_user"]).schema, [])
        per_post = fact_ops.fact_user_posts(dims["dim_post"], dims["dim_user"], dims["dim_media"]).schema
        out["fact_user_posts"] = (
            T.StructType(per_post.fields + [T.StructField("run_id", T.StringType())]), ["run_id"])
        totals = fact_ops.fact_totals(dims["dim_post"], dims["dim_user"], dims["dim_media"], dims["dim_place"])
        out["fact_totals"] = (T.StructType([T.StructField("run_id", T.StringType())] + totals.schema.fields), [])
        return out

    def create(self, tables: list[str] | None = None) -> "Warehouse":
        """Idempotently create the database and the given tables (all eight
        by default)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_db'")
        for table, (schema, parts) in self.schemas().items():
            if tables is not None and table not in tables:
                continue
            if table not in RECOMPUTED:
                create_table(self.spark, self.name(table), schema, self.location(table), parts,
                             BUCKETED.get(table, ()), self.buckets)
                continue
            create_table(self.spark, self.name(f"{table}_runs"), schema, self.location(table), parts)
            if not self.spark.catalog.tableExists(self.name(table)):
                self.show_run(table, "")
        return self

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def insert(self, table: str, df: DataFrame, grouped: bool = False) -> None:
        """Append rows to a table.  ``grouped`` rows lie together by hour already
        and are written as they lie, without a shuffle."""
        from postlens.sources.landing import rebalance_by_hour
        if set(HOUR) <= set(df.columns):
            df = df if grouped else rebalance_by_hour(df)
        elif table in BUCKETED:
            df = df.repartition(self.buckets, *BUCKETED[table])  # one file for each bucket
        insert_rows(df, self.name(table))

    def publish(self, table: str, df: DataFrame, run_id: str) -> None:
        """Replace a fact that is recomputed in full: store the rows as run
        ``run_id`` and let the fact's name show them.

        Nothing is deleted: the view changes only once the run is complete,
        so a failed run never shows.  Old runs stay until they are expired
        with ``ALTER TABLE <fact>_runs DROP PARTITION (run_id = ...)``."""
        insert_rows(df.withColumn("run_id", F.lit(run_id)), self.name(f"{table}_runs"))
        self.show_run(table, run_id)

    def show_run(self, table: str, run_id: str) -> None:
        """Let the name of a recomputed fact show the rows of one run."""
        runs = self.name(f"{table}_runs")
        columns = [c for c in self.spark.table(runs).columns if c != "run_id"]
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS "
                       f"SELECT {', '.join(columns)} FROM {runs} WHERE run_id = '{run_id}'")


def new_run_id() -> str:
    """A run id that sorts by start time (UTC, microseconds) and is unique."""
    import datetime as dt
    import uuid
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and hold a finished write, in order."""
    # Spark marks a finished write with this file.
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in files or ())


def create_warehouse(spark: SparkSession, root: str, database: str = "postlens", buckets: int = 8) -> Warehouse:
    return Warehouse(spark, root, database, buckets).create()
