"""What posts think: by rated words, and by what all their words turn out to say.

Rated words label some posts as praise or complaint.  From these, every word
gets a weight, so that words no list holds count too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import WORD_CHAR


def spoken_words(text: Column) -> Column:
    """The words of a text in lower case and in order; an apostrophe within a
    word, straight or curly, belongs to it."""
    lower = F.translate(F.lower(text), "’", "'")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(f"{WORD_CHAR}+(?:'{WORD_CHAR}+)*"), 0), F.array().cast("array<string>"))


def latest_texts(posts: DataFrame) -> DataFrame:
    """The text of each post in its latest batch that has one (of several, the
    largest): ``id``, ``text``, null if the post never had a text."""
    delivered = F.when(F.col("text").isNotNull(), F.struct("batch_id", "text"))
    return posts.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(delivered)["text"].alias("text"))


def rate_posts(texts: DataFrame, rated: DataFrame, reach: int = 2) -> DataFrame:
    """Rate every post by the rated words in it.

    ``rated`` has ``word``, ``strength`` (below 0 for complaint) and ``negates``.  A
    word that negates turns the sense of the next ``reach`` words.  Returns ``id``,
    the strengths for and against, the ``score`` from -1 to 1 and a ``label``.
    """
    # One row, as large as the word list, which is bounded by the language.
    ratings = rated.agg(F.map_from_entries(F.collect_list(F.struct("word", F.struct("strength", "negates"))))).scalar()

    def strengths(ratings_of_words: Column) -> Column:
        def strength(rating: Column, i: Column) -> Column:
            before = F.slice(ratings_of_words, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)))
            turned = F.exists(before, lambda r: F.coalesce(r["negates"], F.lit(False)))
            return F.coalesce(F.when(turned, -rating["strength"]).otherwise(rating["strength"]), F.lit(0))

        return F.transform(ratings_of_words, strength)

    def sums(found: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("positive"), F.lit(0).cast("long").alias("negative"))
        return F.aggregate(found, start, lambda a, s: F.struct(
            (a["positive"] + F.greatest(s, F.lit(0))).alias("positive"), (a["negative"] + F.greatest(-s, F.lit(0))).alias("negative")))

    # As variables of outer functions, lists are computed once and not again for every word.
    rows = texts.select("id", F.struct(spoken_words(F.col("text")).alias("words"), ratings.alias("ratings")).alias("post"))
    rated_words = F.transform(F.array("post"), lambda p: F.transform(p["words"], lambda w: F.try_element_at(p["ratings"], w)))
    summed = rows.select("id", F.transform(rated_words, lambda r: sums(strengths(r)))[0].alias("sums")).select("id", "sums.*")
    score = F.coalesce(F.try_divide(F.col("positive") - F.col("negative"), F.col("positive") + F.col("negative")), F.lit(0.0))
    return summed.withColumn("score", score).withColumn(
        "label", F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative").otherwise("neutral"))


def learn_words(labelled: DataFrame) -> DataFrame:
    """Weigh every word of posts labelled ``positive`` or ``negative``: ``word`` and
    ``weight``, above 0 for words that praise holds more often than complaint.

    ``labelled`` has ``text`` and ``label``.  A word counts once per post.
    """
    examples = labelled.where(F.col("label").isin("positive", "negative")).select(
        F.array_distinct(spoken_words(F.col("text"))).alias("words"), (F.col("label") == "positive").alias("praise"))
    praise, complaint = F.count_if("praise"), F.count_if(~F.col("praise"))
    all_praise, all_complaint = examples.agg(praise, complaint).first()
    share = F.log((praise + 1) / (all_praise + 2)) - F.log((complaint + 1) / (all_complaint + 2))
    return examples.select(F.explode("words").alias("word"), "praise").groupBy("word").agg(share.alias("weight"))


def score_posts(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add up the ``weights`` of the distinct words of each post: ``id``, ``score``
    (0 without known words) and ``known_words``."""
    words = texts.select("id", F.explode_outer(F.array_distinct(spoken_words(F.col("text")))).alias("word"))
    return words.join(weights, "word", "left").groupBy("id").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("score"), F.count("weight").alias("known_words"))
