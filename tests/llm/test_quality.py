import random

import numpy as np

from postlens.llm.quality import (FEATURES, STATISTICS, covered, drop_low_quality, judge_quality, learn_rules,
                                  text_statistics)

from .conftest import ODD_TEXTS, make_docs


def brute(text):
    text = text or ""
    for c in "\t\v\f\r":
        text = text.replace(c, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(hit))


def test_statistics_equal_brute_force():
    rng = random.Random(2)
    texts = [t[:3000] if t else t for t in ODD_TEXTS]
    texts += ["".join(rng.choices(["a ", "b ", "a\n", "#| ", "é ", "\n"], k=rng.randint(0, 40))) for _ in range(300)]
    for text in texts:
        assert text_statistics(text)[:5] == brute(text)


def test_learned_list_separates_and_spares_noise():
    rng = np.random.default_rng(4)
    symbols, capitals = rng.random(3000), rng.random(3000)
    bad = ((symbols > 0.8) & (capitals < 0.5)) | (capitals > 0.95)
    features = {"symbols per word": symbols, "capitals per character": capitals}
    rules = learn_rules(features, bad)
    rejected = np.any([covered(r, features) for r in rules], axis=0)
    assert (rejected == bad).mean() > 0.97
    assert learn_rules(features, rng.random(3000) < 0.3) == []
    assert learn_rules({k: np.array([]) for k in FEATURES}, np.array([])) == []


def test_verdicts_follow_held_out_labels(spark, tables):
    docs, labels = tables("documents", "sf0.01"), tables("labels", "sf0.01")
    half = labels.where("doc_id % 2 = 0")
    rows = judge_quality(docs, half).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in rows) > 0.95 * len(rows)


def test_odd_and_empty_tables(spark, odd_docs, no_docs, tables):
    labels = tables("labels")
    rows = {r["doc_id"]: r for r in judge_quality(odd_docs, labels).collect()}
    assert rows.keys() == set(range(len(ODD_TEXTS)))
    assert rows[0]["base_failed"] and not rows[0]["kept"] and rows[0][STATISTICS[0]] == 0
    assert judge_quality(no_docs, labels).count() == 0
    good = make_docs(spark, [" ".join(f"word{i}" for i in range(60)), None, "short"])
    kept = drop_low_quality(good, labels.limit(0))
    assert kept.columns == good.columns and [r["doc_id"] for r in kept.collect()] == [0]
