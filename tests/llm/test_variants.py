import random
import re
from collections import Counter

from postlens.llm import variants
from postlens.llm.variants import count_words, spelling_variants
from tests.llm.conftest import ODD_TEXTS, make_docs

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(texts, shortest=5, least=3):
    found = Counter(w.translate(A_TO_Z) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if len(w) >= shortest and c >= least}
    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in around.items()}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in n}


def compare(spark, texts):
    rows = [tuple(r) for r in spelling_variants(make_docs(spark, texts)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts)


def test_chains_and_ties(spark, monkeypatch):
    monkeypatch.setattr(variants, "CHUNK_CHARS", 15)
    # Words made up for the test: a chain of forms, ties, replaced, lost and doubled letters.
    counts = {"letter": 100, "lettre": 9, "leter": 40, "leters": 12, "eters": 5, "beters": 3, "Letter": 4, "lettér": 3,
              "colour": 7, "color": 7, "colours": 3, "aaaaa": 8, "aaaaaa": 4, "baaaaa": 8, "ÀÉÎÕÜ": 3, "àéîõü": 9,
              "àéîõ": 9, "seldom": 2, "tiny": 9, "x×y÷z": 3}
    compare(spark, [f"{w}1" * n for w, n in counts.items()] + [None, ""])


def test_random_words(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcé", k=draw.randint(4, 7))) for _ in range(600)]
    compare(spark, [" ".join(draw.choices(words, k=50)) for _ in range(60)])


def test_odd_texts(spark, monkeypatch):
    compare(spark, ODD_TEXTS)
    compare(spark, [])
    monkeypatch.setattr(variants, "HELD_WORDS", 1)
    found = {r["word"]: r["n"] for r in count_words(make_docs(spark, ["One two", "TWO", None, "été É"])).collect()}
    assert found == {"one": 1, "two": 2, "été": 1, "É": 1}
