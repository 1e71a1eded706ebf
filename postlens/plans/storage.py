"""Storage and catalog jobs: partitioned landing writes and reads, landing
tables, partition recovery, batch concatenation and marks, reset and ad hoc
SQL.  Each writes under a fresh folder in the shared folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.basic import after_batch as rows_after
from postlens.operators.basic import union_batches as concat_batches
from postlens.operators.dimensions import DIMENSIONS
from postlens.operators.upkeep import export_accounts, repair_landing
from postlens.plans.inputs import landing
from postlens.plans.warehouse import FIRST_LOAD_LAST_BATCH, new_warehouse
from postlens.schemas import HOUR, LANDING
from postlens.session import run_dir
from postlens.sources import catalog
from postlens.sources.landing import hour_range, read_landing, write_landing

# Hours read by the pruned read job: 2024-03-08 09:00 to 11:00 UTC.
CHOSEN_HOURS = hour_range(dt.datetime(2024, 3, 8, 9), dt.datetime(2024, 3, 8, 11))


def _database(spark: SparkSession, root: str) -> str:
    name = "postlens_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/_db'")
    return name


def read_landing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landing as hour folders, then read back only the chosen hours."""
    path = f"{run_dir(spark, 'landing_hours')}/landing"
    write_landing(landing(spark, data_dir), path)
    return read_landing(spark, path, CHOSEN_HOURS).select(
        "id", "created_at", "batch_id", "author_id", "text", *HOUR)


def write_landing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first load, then overwrite with the second, which replaces
    exactly the hours it holds."""
    path = f"{run_dir(spark, 'landing_write')}/landing"
    rows = landing(spark, data_dir)
    write_landing(rows.where(F.col("batch_id") <= FIRST_LOAD_LAST_BATCH), path, "append")
    write_landing(rows_after(rows, FIRST_LOAD_LAST_BATCH), path, "overwrite")
    return read_landing(spark, path).select("id", "batch_id", "created_at", *HOUR)


def repair_legacy_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landing rows by hour in the form that the ingest gives them
    today, and read them back."""
    path = f"{run_dir(spark, 'landing_repaired')}/landing"
    write_landing(repair_landing(landing(spark, data_dir)), path)
    return read_landing(spark, path)


def append_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a landing table on first append, then append a batch whose
    columns come in reverse order; columns are matched by name."""
    root = run_dir(spark, "landing_table")
    table = f"{_database(spark, root)}.landing"
    rows = landing(spark, data_dir)
    catalog.append_table(rows.where(F.col("batch_id") <= FIRST_LOAD_LAST_BATCH), table, f"{root}/landing")
    later = rows_after(rows, FIRST_LOAD_LAST_BATCH)
    catalog.append_table(later.select(*reversed(later.columns)), table, f"{root}/landing")
    return spark.table(table).select("id", "batch_id", "created_at", "text", "author_id")


def landing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register hour folders written behind the catalog's back, then count
    rows per registered hour."""
    root = run_dir(spark, "landing_partitions")
    table = f"{_database(spark, root)}.landing"
    catalog.create_table(spark, table, LANDING, f"{root}/landing", HOUR)
    write_landing(landing(spark, data_dir), f"{root}/landing")
    catalog.recover_partitions(spark, table)
    return spark.table(table).groupBy(*HOUR).agg(F.count(F.lit(1)).alias("rows"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate a full first batch with a second lacking the place and
    mention columns; the missing columns come out null."""
    rows = landing(spark, data_dir)
    first = rows.where(F.col("batch_id") <= FIRST_LOAD_LAST_BATCH)
    dropped = [c for c in rows.columns if c.startswith("place_")] + ["entities_mentions"]
    second = rows_after(rows, FIRST_LOAD_LAST_BATCH).drop(*dropped)
    return concat_batches(first, second).select("id", "batch_id", "place_id", "entities_mentions", "text")


def after_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above the mark, each with the new mark: the largest batch seen."""
    rows = landing(spark, data_dir)
    mark = rows.select(F.greatest(F.lit(FIRST_LOAD_LAST_BATCH), F.max("batch_id")).cast("int")).scalar()
    return rows_after(rows, FIRST_LOAD_LAST_BATCH).select(
        "id", "batch_id", "created_at", mark.alias("new_mark"))


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a managed landing table and the four dimensions, then empty the
    landing table and drop the dimension tables; report rows before and
    after, and whether each dimension's files are still on storage."""
    wh = new_warehouse(spark, "reset")
    rows = landing(spark, data_dir)
    landing_table = wh.name("landing")
    rows.write.format("parquet").saveAsTable(landing_table)
    report = [("landing", "truncate", spark.table(landing_table).count())]
    for name, (build, _) in DIMENSIONS.items():
        wh.insert(name, build(rows))
        report.append((name, "drop", wh.table(name).count()))
    catalog.reset_table(spark, landing_table)
    out = [(report[0][0], report[0][1], report[0][2], spark.table(landing_table).count(), None)]
    for name, action, before in report[1:]:
        catalog.reset_table(spark, wh.name(name), drop=True)
        kept = spark.read.parquet(wh.location(name)).count()
        out.append((name, action, before, None, kept == before))
    return spark.createDataFrame(
        out, "table_name string, action string, rows_before bigint, rows_after bigint, files_kept boolean")


# Analyst question answered by the ad hoc SQL job: per language, posts,
# distinct authors and how many of those authors have a verified snapshot.
AD_HOC_QUESTION = """
SELECT p.language, count(DISTINCT p.tweet_id) AS posts, count(DISTINCT p.author_id) AS authors,
       count(DISTINCT CASE WHEN u.verified THEN u.user_id END) AS verified_authors
FROM dim_post p LEFT JOIN (SELECT DISTINCT user_id, verified FROM dim_user) u ON u.user_id = p.author_id
GROUP BY p.language
"""


def ad_hoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analyst SQL over landing and dimension views."""
    rows = landing(spark, data_dir)
    views = {name: build(rows) for name, (build, _) in DIMENSIONS.items()}
    return catalog.query_tables(spark, AD_HOC_QUESTION, landing=rows, **views)


def account_export(spark: SparkSession, data_dir: str,
                   usernames: tuple[str, ...] = ("campus_daily", "matchday_live")) -> DataFrame:
    """Export all that was landed about the accounts with the given names, and
    count the rows that show each relation between an account and a post."""
    rows = landing(spark, data_dir)
    accounts = rows.where(F.col("user_username").isin(*usernames) & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("account_id"))
    exported = export_accounts(rows, accounts, f"{run_dir(spark, 'account_export')}/accounts")
    return (exported.select("account_id", F.explode("relations").alias("relation"), "id")
            .groupBy("account_id", "relation", "id").agg(F.count(F.lit(1)).alias("deliveries")))


# ------------------------------------------------- reference SQL (DuckDB)

READ_LANDING_HOURS_SQL = """
SELECT id, created_at, batch_id, author_id, text, year, month, day, hour FROM landing_posts
WHERE year = 2024 AND month = 3 AND day = 8 AND hour IN (9, 10, 11)"""

WRITE_LANDING_HOURS_SQL = """
WITH w2 AS (SELECT DISTINCT year, month, day, hour FROM landing_posts WHERE batch_id > 2016)
SELECT id, batch_id, created_at, year, month, day, hour FROM landing_posts l
WHERE batch_id > 2016 OR (batch_id <= 2016 AND NOT EXISTS (
  SELECT 1 FROM w2 WHERE w2.year = l.year AND w2.month = l.month AND w2.day = l.day AND w2.hour = l.hour))"""

APPEND_LANDING_TABLE_SQL = """
SELECT id, batch_id, created_at, text, author_id FROM landing_posts"""

LANDING_PARTITIONS_SQL = """
SELECT year, month, day, hour, count(*) AS rows FROM landing_posts GROUP BY year, month, day, hour"""

UNION_BATCHES_SQL = """
SELECT id, batch_id, CASE WHEN batch_id <= 2016 THEN place_id END AS place_id,
  CASE WHEN batch_id <= 2016 THEN entities_mentions END AS entities_mentions, text
FROM landing_posts"""

AFTER_BATCH_SQL = """
SELECT id, batch_id, created_at, (SELECT greatest(2016, max(batch_id)) FROM landing_posts) AS new_mark
FROM landing_posts WHERE batch_id > 2016"""
