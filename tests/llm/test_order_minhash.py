import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postlens.llm.order_minhash import fingerprint_documents, kmer_hashes, likeness, numbered_kmers, order_signature
from tests.llm.conftest import ODD_TEXTS, make_docs

ORDERS = np.random.default_rng(5).integers(0, 1 << 32, 400, np.uint32) | np.uint32(1)


def same(a, b, **how):
    how = {"k": 4, "chosen": 2} | how
    return float((order_signature(a, ORDERS, **how) == order_signature(b, ORDERS, **how)).mean())


def test_equal_runs_have_equal_hashes():
    text = "".join(random.Random(2).choices("ab€", k=300))
    for k in range(1, 12):
        runs = [text[i:i + k] for i in range(len(text) - k + 1)]
        hashes = kmer_hashes(text, k).tolist()
        assert len(hashes) == len(runs) and len(set(hashes)) == len(set(runs)) == len(set(zip(hashes, runs)))


def test_repeated_runs_are_numbered():
    text = "abababab" * 3 + "xyz"
    hashes = kmer_hashes(text, 2)
    place, numbered = numbered_kmers(hashes)
    assert sorted(place.tolist()) == list(range(len(hashes))) and len(set(numbered.tolist())) == len(hashes)
    # The n-th of equal runs gets the same number in a text of another length.
    longer = numbered_kmers(kmer_hashes(text * 9, 2))
    assert set(numbered.tolist()) - set(longer[1].tolist()) == set()


def test_likeness_follows_shared_runs_and_their_order():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    text = " ".join(words)
    other = " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(400))
    one_word = " ".join([*words[:200], "new", *words[201:]])
    half, turned = " ".join(words[:200]) + other[:len(text) // 2], " ".join(words[200:] + words[:200])
    assert same(text, text) == 1 and same(text, other) < 0.02
    assert same(text, one_word) > 0.9 > same(text, half) > 0.03
    # Moved halves keep all runs: only the order of about half of the pairs tells.
    assert 0.3 < same(text, turned) < 0.7 and same(text, turned, chosen=1) > 0.9


def test_share_of_agreement_is_as_expected():
    # With one run chosen, parts agree as often as the numbered runs overlap.
    draw = random.Random(4)
    a, b = ("".join(draw.choices("ab", k=60)) for _ in range(2))
    runs = [Counter(t[i:i + 4] for i in range(57)) for t in (a, b)]
    overlap = (runs[0] & runs[1]).total() / (runs[0] | runs[1]).total()
    assert abs(same(a, b, chosen=1) - overlap) < 0.12


def test_odd_texts(spark):
    docs = make_docs(spark, [*ODD_TEXTS, "ab", "ab", "💡" * 20])
    found = [tuple(r) for r in fingerprint_documents(docs).collect()]
    texts = dict(enumerate([*ODD_TEXTS, "ab", "ab", "💡" * 20]))
    assert len(found) == len(texts) and all(len(f) == 64 for _, f in found)
    by_text = {}
    for key, print_ in found:
        assert by_text.setdefault(texts[key] or "", print_) == print_
    assert len(set(map(tuple, by_text.values()))) == len(by_text)
    assert fingerprint_documents(make_docs(spark, [])).count() == 0


def test_likeness_column(spark):
    df = spark.createDataFrame([([1, 2, 3, 4], [1, 0, 3, 0]), ([1], None)], "a array<int>, b array<int>")
    assert [r[0] for r in df.select(likeness("a", "b")).collect()] == [0.5, None]
    assert df.select(likeness(F.col("a"), F.col("a"))).first()[0] == 1
