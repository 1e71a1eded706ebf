"""Rendezvous hashing of record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import number_in_group


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins the draw for ``key``.

    Every shard draws a score from a hash of the key and its own number,
    scaled by its weight, and the highest score wins.  A shard's score never
    depends on the other shards, so adding one moves only the records it wins
    and removing one moves only the records it held.  Shards receive records
    in proportion to their weights.  Null keys all go to one shard.
    """
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and weights must be positive")
    draws = [score(s, w) for s, w in weights.items()]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place each record in a shard and number the records of each shard.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, the record's place in its shard from 0.  Only the
    key decides the shard.  A null text counts as empty.  Texts are read once
    and never shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
    )
    return number_in_group(rows, "shard", [key], "slot")
