"""Stream-fed warehouse loads: dimensions from landing read as a stream, and
the incremental refresh of dimensions, facts, totals and insights."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators import facts
from postlens.operators.dimensions import DIMENSIONS, post_rows, user_rows
from postlens.operators.joins import new_rows_by_hour
from postlens.schemas import HOUR
from postlens.sources.catalog import Warehouse, finished_writes, new_run_id
from postlens.streaming.dashboard import LiveDashboard
from postlens.streaming.ingest import start_stream

INSIGHTS = ("top_hashtags", "top_users", "posts_by_weekday", "media_type_counts", "popularity_counts")


def first_batch_versions(rows: DataFrame, key: str, batch: str = "batch_id") -> DataFrame:
    """Distinct rows of the smallest delivery batch per (key, hour).

    Loading batches one after another, each inserting only (key, hour)
    pairs not yet loaded, keeps exactly these rows; computing them at once
    lets one micro-batch hold many delivery batches.  Rows are first reduced
    to distinct versions (partial aggregation absorbs hot keys), so the
    window only sees a few versions per key and hour.
    """
    cols = [c for c in rows.columns if c != batch]
    versions = rows.groupBy(*cols).agg(F.min(batch).alias("_b"))
    first = F.min("_b").over(Window.partitionBy(key, *HOUR))
    return versions.withColumn("_first", first).where(F.col("_b") == F.col("_first")).drop("_b", "_first")


class DimensionStreamLoad:
    """foreachBatch loader of one dimension from landing micro-batches that
    arrive in ascending batch_id order; a replayed micro-batch adds nothing
    because rows are inserted only for (key, hour) pairs not yet stored."""

    BUILDERS = {
        "dim_post": lambda df: post_rows(df, keep=("batch_id",)),
        "dim_user": lambda df: user_rows(df, keep=("batch_id",)),
    }

    def __init__(self, warehouse: Warehouse, table: str):
        self.wh, self.table = warehouse, table
        self.key = DIMENSIONS[table][1]
        self.rows = self.BUILDERS[table]

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            self._load(batch)
        finally:
            batch.unpersist()

    def _load(self, batch: DataFrame) -> None:
        rows = self.rows(batch)
        firsts = first_batch_versions(rows, self.key)
        new = new_rows_by_hour(firsts, self.wh.table(self.table), self.key, hours_from=rows)
        self.wh.insert(self.table, new)


def stream_dimension_load(landing_stream: DataFrame, warehouse: Warehouse, table: str,
                          checkpoint: str, every: str | None = "2 seconds",
                          once: bool = False) -> StreamingQuery:
    """Load ``table`` ("dim_post" or "dim_user") from a landing stream."""
    loader = DimensionStreamLoad(warehouse, table)
    writer = landing_stream.writeStream.foreachBatch(loader.process).option("checkpointLocation", checkpoint)
    return start_stream(writer, every, once)


def load_late_posts(batch: DataFrame, warehouse: Warehouse, pass_id: str) -> dict[str, tuple[DataFrame, int]]:
    """Insert a batch of landing records into the four dimensions.

    A post goes to the hour it was created in, however late it arrives; a
    re-delivered post or snapshot adds nothing because rows are inserted only
    for (key, hour) pairs not stored yet.  There is no watermark, so no post
    is dropped for its age.

    Returns, per dimension, the rows that pass ``pass_id`` adds and how many of
    them were inserted just now.  The rows are stored under the pass first: if it
    fails and is repeated, it finds the same ones and inserts those still missing.
    """
    result = {}
    for name, (build, key) in DIMENSIONS.items():
        stored, folder = warehouse.table(name), f"{warehouse.root}/passes/{pass_id}/{name}"
        before = finished_writes(warehouse.spark, f"{folder}-*")
        path = before[0] if before else f"{folder}-{new_run_id()}"
        if not before:
            build(batch, existing=stored).write.parquet(path)
        rows = warehouse.spark.read.schema(stored.schema).parquet(path)
        missing = new_rows_by_hour(rows, stored, key).checkpoint() if before else rows
        warehouse.insert(name, missing, grouped=not before)
        result[name] = rows, missing.count()
    return result


class WarehouseRefresh:
    """One incremental pass per call of ``load``: new landing rows into the
    dimensions, then the facts, then the totals and the insights.

    All but the per-post fact follow from the rows that the pass adds to the
    dimensions; earlier rows aren't read again.  The per-post fact is
    recomputed in full, unless the pass added no dimension row.

    ``name`` tells streams apart: with the number of a micro-batch it names a
    pass, so a repeated pass is known as such and counts once.
    """

    def __init__(self, warehouse: Warehouse, name: str = "refresh"):
        self.wh, self.dashboard = warehouse, LiveDashboard(warehouse)
        self.name = hashlib.sha256(name.encode()).hexdigest()[:16]
        self.passes: list[dict[str, int]] = []

    def load(self, rows: DataFrame, pass_id: str | None = None) -> dict[str, int]:
        run_id = new_run_id()
        pass_id = pass_id or run_id
        loaded = load_late_posts(rows, self.wh, pass_id)
        new = {name: dimension for name, (dimension, _) in loaded.items()}
        added = {name: inserted for name, (_, inserted) in loaded.items()}
        # An id that a fact lacks was missing from its dimension before this pass too.
        for name, figures in (("fact_post_engagement", facts.fact_post_engagement(new["dim_post"], self.wh.table("fact_post_engagement"))),
                              ("fact_user_activity", facts.fact_user_activity(new["dim_user"], self.wh.table("fact_user_activity")))):
            figures = figures.checkpoint()
            self.wh.insert(name, figures)
            added[name] = figures.count()
        self.dashboard.update(new, pass_id)
        stored = self.wh.table("fact_totals").where(F.col("run_id") == pass_id).limit(1).count()
        if not stored:
            self.wh.insert("fact_totals", self.dashboard.totals().select(F.lit(pass_id).alias("run_id"), "*"))
        added["fact_totals"] = 1 - stored
        # A repeated pass may have failed after its rows were stored, so its own rows decide.
        added |= dict.fromkeys(("fact_user_posts", *INSIGHTS), 0)
        if any(not dimension.isEmpty() for dimension in new.values()):
            dims = {name: self.wh.table(name) for name in DIMENSIONS}
            self.wh.publish("fact_user_posts", facts.fact_user_posts(dims["dim_post"], dims["dim_user"], dims["dim_media"]),
                            run_id)
            added["fact_user_posts"] = self.wh.table("fact_user_posts").count()
            shown = self.dashboard.figures().where(F.col("insight").isin(*INSIGHTS)).groupBy("insight").count()
            added |= dict(tuple(r) for r in shown.collect())
        self.passes.append(added)
        return added

    def added_rows(self) -> list[tuple[str, int]]:
        """Rows added over all passes so far: sums for insert-only tables,
        the latest size for the recomputed per-post fact and insights."""
        out: dict[str, int] = {}
        recomputed = {"fact_user_posts", *INSIGHTS}
        for added in self.passes:
            for name, n in added.items():
                out[name] = (n or out.get(name, 0)) if name in recomputed else out.get(name, 0) + n
        return sorted(out.items())

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        # The pass reads the micro-batch many times; keep it cached for the
        # pass (a lost copy is recomputed from the replayable source), but
        # without the bulky lists that no dimension holds.
        rows = batch.drop("referenced_tweets", "entities_mentions").persist()
        try:
            self.load(rows, f"{self.name}-{epoch_id:012d}")
        finally:
            rows.unpersist()


def refresh_warehouse(landing_stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                      every: str | None = "5 minutes", once: bool = True):
    """Run refresh passes over new landing rows; the stream's checkpoint
    keeps the progress, so a restart neither skips nor repeats rows.
    Returns the query and the ``WarehouseRefresh`` that counts added rows."""
    refresh = WarehouseRefresh(warehouse, checkpoint)
    writer = landing_stream.writeStream.foreachBatch(refresh.process).option("checkpointLocation", checkpoint)
    return start_stream(writer, every, once), refresh
