"""Live hashtag results from the line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.basic import row_digest, top_k
from postlens.operators.dimensions import post_rows
from postlens.sources.catalog import finished_writes, new_run_id
from postlens.streaming.ingest import landing_records, parse_posts, start_stream


COUNTS = "hour_start timestamp, hashtag string, posts long"


class HourlyHashtagCounts:
    """Per creation hour and hashtag, the distinct posts carrying it, as stored
    under ``root``.

    Each micro-batch adds what its new posts count in a folder of its own, so a
    late post updates its own old hour and nothing stored is rewritten.  Every
    ``fold`` micro-batches, all counts so far are added up once more in another
    folder; readers take the newest of these and what came later.
    """

    def __init__(self, spark: SparkSession, root: str, fold: int = 50):
        self.spark, self.root, self.fold = spark, root.rstrip("/"), fold

    def stored(self, kind: str) -> dict[int, str]:
        """The folders of finished writes by micro-batch."""
        folders = finished_writes(self.spark, f"{self.root}/{kind}=*/*")
        return {int(f.rsplit("/", 2)[1].split("=")[1]): f for f in folders}

    def process(self, posts: DataFrame, epoch_id: int) -> None:
        """Count the posts that this micro-batch saw first.  A micro-batch that is
        repeated after its counts were stored adds nothing."""
        if epoch_id not in self.stored("added"):
            new = posts.where("first_seen = last_seen").select("first.*")
            counts = (new.select("hour_start", F.explode(F.array_distinct("hashtags")).alias("hashtag"))
                      .groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("posts")))
            counts.write.parquet(f"{self.root}/added={epoch_id}/{new_run_id()}")
        if (epoch_id + 1) % self.fold == 0 and epoch_id not in self.stored("total"):
            self.result().write.parquet(f"{self.root}/total={epoch_id}/{new_run_id()}")

    def result(self) -> DataFrame:
        """The counts of all micro-batches so far."""
        totals = self.stored("total")
        newest = max(totals, default=-1)
        folders = [f for n, f in self.stored("added").items() if n > newest] + [totals[n] for n in totals if n == newest]
        if not folders:
            return self.spark.createDataFrame([], COUNTS)
        return (self.spark.read.schema(COUNTS).parquet(*folders)
                .groupBy("hour_start", "hashtag").agg(F.sum("posts").alias("posts")))


def first_lines(lines: DataFrame) -> DataFrame:
    """Per post id, the hour and hashtags of its first usable line as ``first``, and
    when a micro-batch first and last saw the id."""
    # Within a micro-batch the time stands still, also when it is repeated.
    posts = landing_records(parse_posts(lines), keep=("line_id",)).withColumn("seen", F.current_timestamp())
    first = F.min_by(F.struct(F.date_trunc("hour", "created_at").alias("hour_start"), "hashtags"), "line_id")
    return posts.groupBy("id").agg(first.alias("first"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def hourly_hashtag_counts_stream(lines: DataFrame, root: str, checkpoint: str,
                                 every: str | None = "2 seconds", once: bool = False):
    """Start the hourly hashtag count over a line stream; returns the query
    and the ``HourlyHashtagCounts`` whose ``result()`` reads the counts.

    The state store holds one entry per post id: its first usable line, and the
    micro-batches that saw the id first and last.  If these are the same, the post
    is new.  So no stored ids are read, whatever their number; on a cluster use the
    RocksDB state store.
    """
    counts = HourlyHashtagCounts(lines.sparkSession, root)
    writer = (first_lines(lines).writeStream.outputMode("update").foreachBatch(counts.process)
              .option("checkpointLocation", checkpoint))
    return start_stream(writer, every, once), counts


def top_hashtags_stream(lines: DataFrame, path: str, checkpoint: str, k: int = 10,
                        every: str | None = "2 seconds", once: bool = False) -> StreamingQuery:
    """Live top-``k`` hashtags over the post dimension built from the line
    stream.

    Streaming deduplication keeps each distinct post-dimension row once (a
    re-delivered identical line changes nothing), a streaming aggregation
    keeps one running count per hashtag, and every micro-batch rewrites the
    small top-``k`` table at ``path``.  Both states are in the checkpoint.
    Rows are deduplicated by the SHA-256 digest of their JSON form, so the
    state holds 32 bytes per distinct row instead of the row and its text;
    it still grows with the post dimension, so on a cluster use the RocksDB
    state store.  Each micro-batch appends its top-``k`` under its epoch;
    ``read_top`` returns the newest.
    """
    dims = post_rows(landing_records(parse_posts(lines)))
    rows = dims.select(row_digest(dims).alias("row_key"), "hashtags_list").dropDuplicates(["row_key"])
    counts = (rows.select(F.explode("hashtags_list").alias("hashtag"))
              .groupBy("hashtag").agg(F.count(F.lit(1)).alias("count")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        top = top_k(batch, "count", "hashtag", k).withColumn("epoch", F.lit(epoch_id).cast("long"))
        top.coalesce(1).write.mode("append").parquet(path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return start_stream(writer, every, once)


def read_top(spark: SparkSession, path: str) -> DataFrame:
    """The newest top list written by ``top_hashtags_stream``."""
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max("epoch").alias("epoch"))
    # A replayed epoch may have appended the same list twice.
    return (stored.join(newest, "epoch", "left_semi").drop("epoch")
            .dropDuplicates(["rank"]))
