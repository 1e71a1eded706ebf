import math
import re
from collections import Counter

import pytest

from postlens.plans import approximate
from postlens.plans.inputs import landing, opinion_posts, sentiment_words
from tests.conftest import data_dir

WORD = re.compile(r"\w+(?:'\w+)*")


def words(text):
    return WORD.findall((text or "").lower().replace("’", "'"))


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_labels_and_learned_weights_equal_plain_python(spark, sf):
    folder = data_dir(sf)
    latest = {}
    for df in (landing(spark, folder), opinion_posts(spark, folder)):
        for r in df.select("id", "batch_id", "text").collect():
            latest[r["id"]] = max(latest.get(r["id"], (-1, "")), (r["batch_id"], r["text"]) if r["text"] is not None else (-1, ""))
    rated = {r["word"]: r for r in sentiment_words(spark, folder).collect()}
    labels, count, examples = {}, {"positive": Counter(), "negative": Counter()}, Counter()
    for post, (_, text) in latest.items():
        said, sums = words(text), [0, 0]
        for i, w in enumerate(said):
            if w in rated:
                turned = any(v in rated and rated[v]["negates"] for v in said[max(0, i - 2):i])
                strength = -rated[w]["strength"] if turned else rated[w]["strength"]
                sums[strength < 0] += abs(strength)
        score = (sums[0] - sums[1]) / sum(sums) if sum(sums) else 0
        labels[post] = label = "positive" if score > 0 else "negative" if score < 0 else "neutral"
        if score:
            examples[label] += 1
            count[label].update(set(said))
    assert {r["id"]: r["label"] for r in approximate.post_sentiment(spark, folder).collect()} == labels
    assert min(examples["positive"], examples["negative"]) > 10

    def weight(w):
        p, n = (math.log((count[x][w] + 1) / (examples[x] + 2)) for x in ("positive", "negative"))
        return p - n

    found = approximate.learned_sentiment(spark, folder).collect()
    assert len(found) == len(latest)
    for r in found:
        known = [w for w in set(words(latest[r["id"]][1])) if any(c[w] for c in count.values())]
        assert r["known_words"] == len(known) and r["score"] == pytest.approx(sum(map(weight, known)), abs=1e-9)
