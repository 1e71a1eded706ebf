from postlens.llm.language import drop_unknown_languages, identify_languages, learn_filters

from .conftest import ODD_TEXTS


def test_held_out_accuracy(spark, tables):
    docs = tables("documents", "sf0.01")
    filters = learn_filters(docs.where("doc_id % 3 > 0"))
    rows = identify_languages(docs, filters).join(docs.where("doc_id % 3 = 0 and lang is not null"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) > 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(spark, tables, odd_docs, no_docs):
    filters = learn_filters(tables("documents"))
    rows = {r["doc_id"]: r for r in identify_languages(odd_docs, filters).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (rows[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    kept = drop_unknown_languages(odd_docs, filters)
    assert kept.columns == odd_docs.columns
    assert not {0, 1, 2, 3} & {r["doc_id"] for r in kept.collect()}
    assert identify_languages(no_docs, filters).count() == 0


def test_nothing_to_learn_from(spark, odd_docs):
    rows = identify_languages(odd_docs, learn_filters(odd_docs)).collect()
    assert {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0.0)}


def test_long_text_in_parts():
    from postlens.llm.language import LanguageFilters, grams, slots
    import numpy as np
    table = np.zeros((1 << 12, 1), np.uint8)
    for at in slots(grams(["hello world"])[0], len(table)):
        table[at] = 1
    names, scores = LanguageFilters(["xx"], table).predict(["hello world " * 300_000, "hello", "?"])
    assert names == ["xx", "xx", "und"] and scores[0] > 0.99 and scores[2] == 0


def test_parts_of_a_long_text_hold_its_trigrams():
    from postlens.llm.language import grams, grams_in_parts
    import numpy as np
    for text in ["abcdefg hij, klm", "a", "?", "日本語のテキスト です", " x yz "]:
        for size in range(1, 6):
            assert np.concatenate([*grams_in_parts(text, size)]).tolist() == grams([text])[0].tolist()


def test_texts_of_a_rare_language_stay(spark, tables):
    """A made-up language with a single short text beside those of the corpus."""
    rare = "zokuvi pelanto rimuska dovegi tranulo kespi zokuvi womebra pelanto fuscali"
    docs = tables("documents").select("doc_id", "text", "lang")
    docs = docs.union(spark.createDataFrame([(-1, rare, "zk"), (-2, "qxqz vwkj xqzw jjqx", None)], docs.schema))
    filters = learn_filters(docs)
    assert identify_languages(docs.where("doc_id = -1"), filters).first()["score"] < 0.5
    kept = {r["doc_id"] for r in drop_unknown_languages(docs, filters).select("doc_id").collect()}
    assert -1 in kept and -2 not in kept
