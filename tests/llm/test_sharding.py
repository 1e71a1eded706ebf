from collections import Counter

from pyspark.sql import functions as F

from postlens.llm.sharding import assign_shards, rendezvous_shard

from .conftest import ODD_TEXTS, make_docs


def test_every_record_has_one_gapless_slot(spark, odd_docs):
    rows = assign_shards(odd_docs, {0: 1.0, 1: 2.0}).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(ODD_TEXTS)))
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in enumerate(ODD_TEXTS)}


def test_weights_and_growth(spark):
    ids = spark.range(20_000)
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    both = ids.select(rendezvous_shard(F.col("id"), weights).alias("old"),
                      rendezvous_shard(F.col("id"), weights | {3: 1.0}).alias("new")).collect()
    assert all(r["new"] in (r["old"], 3) for r in both)
    share = Counter(r["old"] for r in both)
    assert abs(share[2] / 20_000 - 0.5) < 0.02
    assert abs(sum(r["new"] == 3 for r in both) / 20_000 - 0.2) < 0.02


def test_null_and_repeated_keys_and_empty_table(spark, no_docs):
    docs = make_docs(spark, ["a", "b", "c", "c"], [None, None, 7, 7])
    rows = assign_shards(docs, {0: 1.0, 1: 1.0, 2: 1.0}).collect()
    assert len(rows) == 4 and len({(r["shard"], r["slot"]) for r in rows}) == 4
    assert assign_shards(no_docs, {0: 1.0}).count() == 0
