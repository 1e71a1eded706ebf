import random
import re

from postlens.llm.decontamination import drop_contaminated, find_contamination

from .conftest import make_docs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window=10):
    ours, hit, found = words(text), set(), set()
    for key, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        if not size:
            continue
        runs = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)}
        for i in range(len(ours) - size + 1):
            if tuple(ours[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(str(key))
    return len(ours), len(hit), sorted(found)


def test_hits_equal_brute_force(spark, no_docs):
    rng = random.Random(6)
    vocabulary = ["a", "b", "É", "x1", "Long", "zebra", "日本"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 4, 5, 7, 9, 10, 11, 30])))) for i in range(12)]
    # One word repeated, so that a shared run contains equal hashes.
    items += [(20, None), (21, "same " * 12), (21, "other key twice and more than ten words long it is so")]
    items = [(k, t) for k, t in items if len(words(t)) != 1]
    # Several items with the same passages.
    items += [(k + 100, f"{t} tail") for k, t in items[:5]] + [(k + 200, t) for k, t in items if t]
    texts = [None, "", "...", "Same, same; " * 9, "same " * 8]
    for _ in range(80):
        text = rng.choices(vocabulary, k=rng.randint(0, 40))
        _, item = rng.choice(items)
        passage = words(item)
        start = rng.randint(0, max(0, len(passage) - 9))
        texts.append("-".join(text + passage[start:start + rng.randint(5, 14)] + text[:7]))
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in find_contamination(make_docs(spark, texts), bench).collect()}
    for i, text in enumerate(texts):
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == brute(text, items), text
    assert find_contamination(no_docs, bench).count() == 0
    assert find_contamination(make_docs(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0


def test_contaminated_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = make_docs(spark, [f"before {item} after", "clean text", None, item], [1, 2, 3, None])
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_rows_of_one_key_are_judged_apart(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = make_docs(spark, [item, "clean one", "clean two", item, "clean three"], [None, None, None, 7, 7])
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r["text"] for r in kept.collect()) == ["clean one", "clean three", "clean two"]
