"""Landing records as Parquet partitioned by the post's UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.joins import restrict_to_days
from postlens.schemas import HOUR, LANDING
from postlens.sources.catalog import finished_writes, new_run_id


def restrict_to_hours(rows: DataFrame, hours: list[tuple]) -> DataFrame:
    """Keep only the given (year, month, day, hour) partitions, as literal
    filters the scan turns into partition pruning: plain ones by day, which
    any catalog can prune by, and the exact hours."""
    if not hours:
        return rows.where(F.lit(False))
    wanted = ", ".join(f"({int(y)}, {int(m)}, {int(d)}, {int(h)})" for y, m, d, h in sorted(hours))
    return restrict_to_days(rows, sorted({tuple(h[:3]) for h in hours})).where(F.expr(f"(year, month, day, hour) IN ({wanted})"))


def rebalance_by_hour(df: DataFrame) -> DataFrame:
    """Group rows by hour before a partitioned write so that each hour gets
    few files.  Adaptive execution (which also runs inside ``foreachBatch``)
    splits an oversized hour over several tasks and merges small ones, so a
    hot hour never lands on one task."""
    return df.hint("rebalance", *HOUR)


def spread_by_hour(df: DataFrame, ways: int = 8, key: str = "id") -> DataFrame:
    """Group rows by hour for a partitioned write where adaptive execution
    does not run (a streaming query's own sink): each hour is spread over up
    to ``ways`` tasks by a hash of ``key``, so the busy current hour of a
    micro-batch is written by several tasks and a quiet hour gets at most
    ``ways`` files."""
    return df.repartition(*[F.col(c) for c in HOUR], F.pmod(F.xxhash64(F.col(key)), F.lit(ways)))


def write_landing(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write landing records under ``path`` in one folder per year, month,
    day and hour.  ``overwrite`` replaces exactly the hours this write holds
    and leaves other hours intact.  Never point it at a folder a stream
    writes: that stream's log would not list these files."""
    writer = rebalance_by_hour(df).write.partitionBy(*HOUR)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode(mode).parquet(path)


def read_landing(spark: SparkSession, path: str, hours: list[tuple] | None = None) -> DataFrame:
    """Landing records of a partitioned folder, hour columns kept.  With
    ``hours`` (a list of (year, month, day, hour)), only those partitions
    are read."""
    df = spark.read.schema(LANDING).parquet(path)
    return df if hours is None else restrict_to_hours(df, hours)


def compact_landing(spark: SparkSession, source: str, target: str) -> str:
    """Copy a landing folder into few files per hour; only an hour too large
    for one task gets more.

    Every copy is a new folder under ``target``, whose path is returned, and
    ``read_compacted`` reads the newest finished one, so copying again doubles
    nothing.  Of a folder that a stream writes, the files of finished
    micro-batches count; it stays as it is, and the stream can go on.
    """
    copy = f"{target}/copy-{new_run_id()}"
    write_landing(read_landing(spark, source), copy)
    return copy


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished copy that ``compact_landing`` made under ``target``."""
    copies = finished_writes(spark, f"{target}/copy-*")
    if not copies:
        raise FileNotFoundError(f"no finished copy under {target}")
    return read_landing(spark, copies[-1])


def read_landing_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Landing records as a stream of new files under ``path`` (a folder or a
    single Parquet file), with the declared landing schema."""
    from postlens.sources.lines import stream_path
    source, extra = stream_path(spark, path)
    return spark.readStream.schema(LANDING).options(**{**extra, **options}).parquet(source)


def hour_range(start, end) -> list[tuple]:
    """(year, month, day, hour) of every hour from ``start`` to ``end``
    inclusive; both are datetimes on the hour."""
    import datetime as dt
    out, t = [], start
    while t <= end:
        out.append((t.year, t.month, t.day, t.hour))
        t += dt.timedelta(hours=1)
    return out
