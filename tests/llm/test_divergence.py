import re
from collections import Counter, defaultdict

from postlens.llm import divergence
from postlens.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, least, top):
    """The same comparison in plain Python over every kept term of every group."""
    in_docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        words = [w.translate(A_TO_Z) for w in TERM.findall(text or "")]
        in_docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
        sources[lang or ""].add(source or "")

    rows = []
    for lang in sources:
        kept = [w for w, n in in_docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}

        own = {s: shares(counts[lang, s]) for s in sources[lang]}
        typical = shares(sum((counts[lang, s] for s in sources[lang]), Counter()))
        for s, p in own.items():
            pairs = [(o, sum((p[w] - q[w]) ** 2 // q[w] for w in kept)) for o, q in own.items() if o != s]
            terms = [(w, (p[w] - q) ** 2 // q) for w, q in typical.items() if counts[lang, s][w] and p[w] > q]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                rows += [(lang, s, part, *x, i) for i, x in enumerate(found, 1) if part == "pair" or i <= top]
    return Counter(rows)


def compare(spark, docs, least=2, top=3):
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "text string, lang string, source string, term string, count int")
    assert Counter(tuple(r) for r in source_divergence(df, least, top).collect()) == expected(docs, least, top)


def test_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK_CHARS", 20)
    # Texts made up for the test, with odd ones among them.
    docs = [("The cat, the DOG and the café\x00x", "en", "a"), ("the cat's dog; naïve CAFÉ ÉTÉ été", "en", "b"),
            ("the the the cat 日本 日本 x9y", "en", "b"), ("日本 the dog-cat", "en", None), (None, "en", "empty"),
            ("...!", None, "a"), ("only once here", None, "b"), ("", "", "c"), ("un deux", "fr", "a"),
            ("un deux trois", "fr", "a"), ("word " * 5000 + "the", "en", "c"), ("Word the", "en", "a")]
    compare(spark, docs)
    compare(spark, docs * 2, least=1, top=1)


def test_tasks_hand_on_counts_early(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 1)
    compare(spark, [(f"one two w{'abc'[i % 3]} z", "en", "st"[i % 2]) for i in range(50)])


def test_no_rows(spark):
    compare(spark, [])


def test_large_counts_stay_exact(spark):
    from pyspark.sql import functions as F
    count, total = 7 * 10**12 + 3, 10**14 + 7
    df = spark.createDataFrame([(count, total)], "count long, total long")
    found = df.select(divergence.share(F.col("count"), F.col("total"), F.lit(11))).first()[0]
    assert found == 1 + 10**9 * (count + 1) // (total + 11)
