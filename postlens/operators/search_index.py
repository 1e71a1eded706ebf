"""An index of the words of posts, for searches that don't read the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import WORD_CHAR
from postlens.sources.catalog import finished_writes, new_run_id

POSTINGS = "word string, id string, text_key long, places array<int>, part int"


def words_of(text: Column) -> Column:
    """The words of a text in order and in lower case, a word being the longest
    run of letters, digits and underscores."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}+"), 0), F.lower)


class SearchIndex:
    """Postings under ``root``: for every word of a text, the places where it stands.

    Each batch adds a folder of its own, divided into ``parts`` by a hash of the
    word and sorted by word in files, so that a search reads only the parts and the
    row groups that hold its words.  A batch indexed again after a failure, or a
    post delivered again, adds nothing to any result.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def part(self, word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(self.parts)).cast("int")

    def add(self, posts: DataFrame, batch: str | None = None) -> None:
        """Index the texts of ``posts`` (``id``, ``text``); earlier ones aren't read.
        A ``batch`` whose name is known already is left out."""
        batch = batch or new_run_id()
        if finished_writes(self.spark, f"{self.root}/batch={batch}/*"):
            return
        texts = (posts.where(F.col("id").isNotNull() & F.col("text").isNotNull()).select("id", "text").distinct()
                 .select("id", F.xxhash64("text").alias("text_key"), F.posexplode(words_of(F.col("text"))).alias("place", "word")))
        postings = texts.groupBy("word", "id", "text_key").agg(F.sort_array(F.collect_list("place")).alias("places"))
        (postings.withColumn("part", self.part(F.col("word"))).hint("rebalance", "part").sortWithinPartitions("part", "word")
         .write.partitionBy("part").parquet(f"{self.root}/batch={batch}/{new_run_id()}"))

    def postings(self, words: list[str]) -> DataFrame:
        """The stored postings of ``words``."""
        folders = finished_writes(self.spark, f"{self.root}/batch=*/*")
        if not folders:
            return self.spark.createDataFrame([], POSTINGS)
        parts = self.spark.createDataFrame([(w,) for w in words], "word string").select(self.part(F.col("word"))).distinct()
        stored = [self.spark.read.schema(POSTINGS).parquet(f) for f in folders]
        found = stored[0]
        for more in stored[1:]:
            found = found.unionByName(more)
        return found.where(F.col("part").isin([r[0] for r in parts.collect()]) & F.col("word").isin(words))

    def search(self, searches: list[str]) -> DataFrame:
        """Posts in which the words of a search follow one another: ``search``,
        ``id`` and ``matches``, the number of places in the text of the post that
        has most.  A search without words matches nothing."""
        asked = (self.spark.createDataFrame([(s,) for s in searches], "search string").distinct()
                 .withColumn("words", words_of(F.col("search"))))
        wanted = asked.select("search", F.size("words").alias("length"), F.posexplode("words").alias("nth", "word"))
        words = [r[0] for r in wanted.select("word").distinct().collect()]
        # Each word votes for the place where the search would start.
        starts = (self.postings(words).dropDuplicates(["word", "id", "text_key"]).join(F.broadcast(wanted), "word")
                  .select("search", "length", "id", "text_key", F.explode("places").alias("place"), "nth")
                  .groupBy("search", "length", "id", "text_key", (F.col("place") - F.col("nth")).alias("start")).count()
                  .where(F.col("count") == F.col("length")))
        return (starts.groupBy("search", "id", "text_key").agg(F.count(F.lit(1)).alias("matches"))
                .groupBy("search", "id").agg(F.max("matches").alias("matches")))
