"""Post sentiment from a word list, with built-in functions only.

A post's text is split into lower-cased words (hashtags count as words, so
'#happy' is positive).  Each word of the fixed polarity list scores +1 or -1,
flipped when one of the two words before it is a negator ("not good" is
negative, "never bad" positive).  A post's score is (positive - negative) /
(positive + negative) over its scored words, 0 when it has none, and its
label follows the sign.  The word list is a map literal inside one
projection, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English words that carry a clear positive polarity, alphabetical.
POSITIVE_WORDS = (
    "amazing awesome beautiful best better brilliant celebrate congrats congratulations cool "
    "delight delighted enjoy enjoyed excellent excited exciting fantastic fun glad good great "
    "happy helpful impressive inspiring love loved lovely nice perfect pleased proud recommend "
    "success successful superb thank thanks win winner wins wonderful wow"
).split()

# English words that carry a clear negative polarity, alphabetical.
NEGATIVE_WORDS = (
    "angry annoyed annoying awful bad boring broken bug bugs crash disappointed disappointing "
    "disaster fail failed failing failure fear hate hated horrible lose losing loss lost mess "
    "problem problems sad scary slow sorry stuck terrible tired ugly unhappy upset worse worst wrong"
).split()


# Words that negate the polarity of one of the next two words ("t" is what
# is left of "n't" once the text is split into words).
NEGATORS = ("not", "no", "never", "nor", "cannot", "without", "t")


def _polarity_map() -> Column:
    entries = [f"'{w}', 1" for w in POSITIVE_WORDS] + [f"'{w}', -1" for w in NEGATIVE_WORDS]
    return F.expr(f"map({', '.join(entries)})")


def word_scores(text: Column) -> Column:
    """Score of every word of ``text`` (0 for words off the list)."""
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}_]+"),
                     lambda w: w != F.lit(""))
    polarity = _polarity_map()
    negators = F.array(*[F.lit(w) for w in NEGATORS])

    def negated(words, i):
        before = [F.when(i >= k, F.array_contains(negators, F.element_at(words, i - k + 1)))
                  for k in (1, 2)]
        return F.coalesce(before[0], F.lit(False)) | F.coalesce(before[1], F.lit(False))

    def scored(words):
        return F.transform(words, lambda w, i: F.coalesce(F.try_element_at(polarity, w), F.lit(0))
                           * F.when(negated(words, i), -1).otherwise(1))

    # As the variable of an outer function, the split text is computed once
    # and not again for every word.
    return F.element_at(F.transform(F.array(split), scored), 1)


def post_sentiment(landing: DataFrame) -> DataFrame:
    """Per distinct post id (its latest delivered text): counts of positive
    and negative words, a score in [-1, 1] and a label."""
    latest = (landing.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max_by("text", "batch_id").alias("text")))
    scores = word_scores(F.col("text"))
    counted = latest.select(
        "id",
        F.size(F.filter(scores, lambda v: v > 0)).cast("long").alias("positive"),
        F.size(F.filter(scores, lambda v: v < 0)).cast("long").alias("negative"),
    )
    polar = F.col("positive") + F.col("negative")
    score = F.when(polar > 0, (F.col("positive") - F.col("negative")) / polar).otherwise(F.lit(0.0))
    return counted.select(
        "id", "positive", "negative", score.alias("score"),
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral").alias("label"))
