"""Totals and insights that follow the warehouse without reading it again.

Two tables hold what a refresh pass needs to know of all rows before it: the
known keys with what counts about each, and the newest figures.  A pass merges
the rows that it adds to the dimensions into both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.time import weekday_name
from postlens.functions.values import placeholder_to_null
from postlens.operators.facts import TOTALS_MEASURES, totals_measures
from postlens.sources.catalog import Warehouse, create_table, new_run_id

TOTALS = "build_fact_totals"
#: Insights of which only the highest values are shown.
TOPS = ("top_hashtags", "top_users")
#: The row that names the last pass and holds its number.
PASS = "pass"
FIGURES = T.StructType([T.StructField("insight", T.StringType()), T.StructField("label", T.StringType()),
                        T.StructField("value", T.LongType())])
KEYS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
                     T.StructField("flags", T.IntegerType()), T.StructField("pass_no", T.LongType())])
FLAG = {measure: 1 << i for i, measure in enumerate(TOTALS_MEASURES)}
#: Set once a post refers to the key: only then its other flags count.
REFERRED = 1 << len(FLAG)


def flagged_keys(added: dict[str, DataFrame]) -> DataFrame:
    """One row per key of the added dimension rows, and per key that the added
    posts refer to: ``kind``, ``key`` and what counts about it as ``flags``."""
    def keys(kind: str, rows: DataFrame, key: Column, flags: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), key.alias("key"), flags.alias("flags")).where("key IS NOT NULL")

    parts = []
    for kind, (key, measures) in totals_measures().items():
        flags = reduce(Column.bitwiseOR, [F.when(counts, FLAG[m]).otherwise(0) for m, counts in measures.items()])
        parts.append(keys(kind, added[kind], F.col(key), flags))
    posts, referred = added["dim_post"], F.lit(REFERRED)
    parts += [keys("dim_post", posts, F.col("tweet_id"), referred), keys("dim_user", posts, F.col("author_id"), referred),
              keys("dim_media", posts, F.explode("media_ids"), referred),
              keys("dim_place", posts, F.col("tweet_location"), referred)]
    return reduce(DataFrame.unionByName, parts).groupBy("kind", "key").agg(F.bit_or("flags").alias("flags"))


def added_figures(added: dict[str, DataFrame]) -> DataFrame:
    """What the added dimension rows contribute to the five insights."""
    def figures(insight: str, rows: DataFrame, label: Column, value: Column | None = None) -> DataFrame:
        return rows.select(F.lit(insight).alias("insight"), label.alias("label"),
                           (F.lit(1) if value is None else value).cast("long").alias("value")).dropna()

    posts, users = added["dim_post"], added["dim_user"]
    return merge_figures(reduce(DataFrame.unionByName, [
        figures("top_hashtags", posts, F.explode("hashtags_list")),
        figures("top_users", users, F.col("username"), F.col("followers_count")),
        figures("posts_by_weekday", posts, weekday_name(F.col("tweet_date"))),
        figures("media_type_counts", added["dim_media"], placeholder_to_null(F.col("media_type"))),
        figures("popularity_counts", users, placeholder_to_null(F.col("user_popularity")))]))


def merge_figures(figures: DataFrame) -> DataFrame:
    """Add up the figures of each label; of followers, the highest counts."""
    merged = F.when(F.col("insight") == "top_users", F.max("value")).otherwise(F.sum("value"))
    return figures.groupBy("insight", "label").agg(merged.alias("value"))


def highest(figures: DataFrame, insights: tuple[str, ...], k: int) -> DataFrame:
    """Keep only the ``k`` highest values of the given insights, ties by label."""
    among = Window.partitionBy("insight").orderBy(F.desc("value"), "label")
    tops, others = (figures.where(c) for c in (F.col("insight").isin(*insights), ~F.col("insight").isin(*insights)))
    return tops.withColumn("rank", F.row_number().over(among)).where(F.col("rank") <= k).drop("rank").unionByName(others)


class LiveDashboard:
    """The figures of a warehouse as of its last pass.

    ``update`` costs as much as the pass is large: of all earlier rows it
    reads only the stored keys, which are bucketed so that they are never
    shuffled, and one figure per hashtag.
    """

    def __init__(self, warehouse: Warehouse, k: int = 10):
        self.wh, self.k = warehouse, k
        create_table(warehouse.spark, warehouse.name("dashboard_keys"), KEYS, warehouse.location("dashboard_keys"),
                     bucketed=("kind", "key"), buckets=warehouse.buckets)
        create_table(warehouse.spark, warehouse.name("dashboard_runs"),
                     T.StructType([*FIGURES, T.StructField("run_id", T.StringType())]),
                     warehouse.location("dashboard"), ["run_id"])
        if not warehouse.spark.catalog.tableExists(warehouse.name("dashboard")):
            warehouse.show_run("dashboard", "")

    def update(self, added: dict[str, DataFrame], pass_id: str) -> None:
        """Merge the rows that pass ``pass_id`` added to each dimension.

        A pass that is already merged changes nothing.  One that failed on the way
        may be repeated with the same rows: flags that it stored are set again.
        """
        stored = self.wh.table("dashboard")
        last = stored.where(F.col("insight") == PASS).first()
        if last and last["label"] == pass_id:
            return
        pass_no = last["value"] + 1 if last else 1
        found = flagged_keys(added).checkpoint()
        known = (self.wh.table("dashboard_keys").where(F.col("pass_no") < pass_no)
                 .join(found, ["kind", "key"], "left_semi").groupBy("kind", "key").agg(F.bit_or("flags").alias("before")))
        before = F.coalesce("before", F.lit(0))
        changed = (found.join(known, ["kind", "key"], "left")
                   .select("kind", "key", before.alias("before"), before.bitwiseOR(F.col("flags")).alias("after"))
                   .where("before != after").checkpoint())
        self.wh.insert("dashboard_keys", changed.select(
            "kind", "key", F.col("after").bitwiseXOR(F.col("before")).alias("flags"), F.lit(pass_no).alias("pass_no")))

        def counted(flags: str, measure: str) -> Column:
            both = FLAG[measure] | REFERRED
            return (F.col(flags).bitwiseAND(F.lit(both)) == both).cast("long")

        gains = changed.agg(*[F.coalesce(F.sum(counted("after", m) - counted("before", m)), F.lit(0)).alias(m)
                              for m in FLAG])
        totals = gains.unpivot([], list(FLAG), "label", "value").select(F.lit(TOTALS).alias("insight"), "label", "value")
        merged = merge_figures(stored.where(F.col("insight") != PASS).unionByName(added_figures(added)).unionByName(totals))
        # An account among the highest was so before or is new: the others can go.
        kept = highest(merged, ("top_users",), self.k)
        this_pass = self.wh.spark.range(1).select(F.lit(PASS).alias("insight"), F.lit(pass_id).alias("label"),
                                                  F.lit(pass_no).alias("value"))
        self.wh.publish("dashboard", kept.unionByName(this_pass), new_run_id())

    def figures(self) -> DataFrame:
        """All totals and insights: ``insight``, ``label`` and ``value``."""
        return highest(self.wh.table("dashboard").where(F.col("insight") != PASS), TOPS, self.k)

    def totals(self) -> DataFrame:
        """The totals as one row with a column for each."""
        mine = self.wh.table("dashboard").where(F.col("insight") == TOTALS)
        return mine.agg(*[F.coalesce(F.max(F.when(F.col("label") == m, F.col("value"))), F.lit(0)).alias(m)
                          for m in TOTALS_MEASURES])
