"""General operators: distinct rows by digest, conditional distinct counts,
top-k, unions and newer batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row.  JSON texts stop at milliseconds, so times
    count as microseconds."""
    values = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def distinct_by_digest(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of the distinct rows of ``df``, one per distinct
    full row.

    Rows are deduplicated by the SHA-256 digest of their JSON form, so the
    shuffle carries 32 bytes plus the kept columns instead of whole rows
    (long texts included); two different rows would need a SHA-256
    collision to be merged.
    """
    return df.select(row_digest(df).alias("_row"), *keep).dropDuplicates(["_row"]).drop("_row")


def conditional_distinct_counts(entities: dict[str, tuple[DataFrame, str, dict[str, Column]]],
                                order: Sequence[str]) -> DataFrame:
    """Several exact distinct counts in one row, each under its own predicate.

    ``entities`` maps an entity name to (rows, key column, {measure:
    predicate}).  Each entity is reduced to one row per key with a 0/1 flag per
    measure (a key counts when any of its rows satisfies the predicate; a
    null predicate counts nowhere), and the flags of all entities are summed
    in one global aggregate.  This avoids both the row copies of several
    COUNT(DISTINCT) in one aggregate and any cross join; empty input gives
    one row of zeros.
    """
    flagged = None
    for rows, key, measures in entities.values():
        per_key = rows.groupBy(key).agg(*[
            F.max(F.coalesce(pred, F.lit(False)).cast("int")).alias(m) for m, pred in measures.items()
        ])
        part = per_key.select(*[
            (F.col(m) if m in measures else F.lit(0)).cast("long").alias(m) for m in order
        ])
        flagged = part if flagged is None else flagged.unionByName(part)
    return flagged.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in order])


def top_k(df: DataFrame, by: str, tie_break: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties by ``tie_break``
    ascending, with a 1-based rank.  Planned as a take-ordered scan: each
    task keeps its own k best, so only k rows per task reach the final sort."""
    best = df.orderBy(F.col(by).desc(), F.col(tie_break).asc()).limit(k)
    order = Window.orderBy(F.col(by).desc(), F.col(tie_break).asc())
    return best.select(F.row_number().over(order).cast("int").alias(rank), *df.columns)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """At most ``k`` rows per group by ``order``, with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= k)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name; a column missing from a batch is
    null there, and duplicate rows are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def after_batch(df: DataFrame, last_batch_id: int, batch: str = "batch_id") -> DataFrame:
    """Rows above a batch high-water mark."""
    return df.where(F.col(batch) > F.lit(last_batch_id))
