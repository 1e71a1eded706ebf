import random

import xxhash

from postlens.llm.components import connected_components
from postlens.llm.simhash import drop_near_duplicates, link_fingerprints, simhash_components

from .conftest import ODD_TEXTS, make_docs


def print_of(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    if not words:
        return 0
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, distance):
    best = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_components_equal_brute_force(spark, no_docs):
    rng, texts = random.Random(5), list(ODD_TEXTS)
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        texts += [" ".join(words)] * 3
        for _ in range(6):  # copies that drift apart
            words = list(words)
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = {r["doc_id"]: r for r in simhash_components(make_docs(spark, texts), distance=3).collect()}
    prints = {i: print_of(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in rows.items()} == prints
    assert {i: r["component_id"] for i, r in rows.items()} == smallest_reachable(prints, 3)
    assert simhash_components(no_docs).count() == 0


def test_many_tiles_of_one_bit_count(spark):
    rng = random.Random(8)
    # Few bits, all in the lowest segment and the sign bit: bit counts repeat often.
    prints = sorted({rng.getrandbits(14) | rng.getrandbits(1) << 63 for _ in range(700)})
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), distance=1, tile=3)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    wanted = smallest_reachable({s: p for (s,), p in zip(signed, prints)}, 1)
    assert {s: found.get(s, s) for s, in signed} == wanted


def test_one_of_each_group_stays(spark):
    docs = make_docs(spark, ["a b c d", "a b c d", "A b c  d", "other words in here", None], [4, 2, 9, 1, None])
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(docs).collect()) == [0, 1, 2]
    assert drop_near_duplicates(docs).columns == docs.columns


def test_one_row_stays_whatever_the_keys(spark):
    texts = ["a b c d"] * 3 + ["other words in here"] * 2 + ["a text of its own", "one more that stands alone"]
    docs = make_docs(spark, texts, [2, 2, 5, None, None, 5, None])
    assert sorted((r["text"], r["doc_id"]) for r in drop_near_duplicates(docs).collect()) == [
        ("a b c d", 2), ("a text of its own", 5), ("one more that stands alone", None), ("other words in here", None)]
