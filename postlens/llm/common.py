"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from postlens.session import run_dir

#: Characters of text that vectorised code handles at once, to bound its memory.
CHUNK_CHARS = 1_000_000


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the corpus.  Python workers on this machine also get the
    package's own folder on their path; on a cluster, install the package."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{folder}/{table}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage with files that every executor reaches, so work is done
    once and survives lost executors; the planner then knows the real size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` with a ``number`` for each row, beside the whole row as the
    struct ``doc``.  Numbers tell rows apart whatever keys they have."""
    return materialize(df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), name)


def text_function(function: Callable[..., pa.Array], returns: DataType | str) -> Callable[..., Column]:
    """A column function from Arrow batches: ``function`` gets one list per
    argument and returns one Arrow array.  It is marked as not deterministic
    so that the planner never evaluates it twice for one row."""
    # Spark reads the kind of function from the hints.
    def batch(*columns: pa.Array) -> pa.Array:
        return function(*(c.to_pylist() for c in columns))

    return F.arrow_udf(batch, returns).asNondeterministic()


def sample_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are no more, picked by a
    hash of ``key``: always the same ones, and without gathering or sorting."""
    share = rows / max(df.count(), rows, 1)
    draw = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(2**53))
    return df.where(draw < share) if share < 1 else df


def by_size(texts: list[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``limit`` characters;
    a longer text has a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n + 1
    if start < len(texts):
        yield start, len(texts)


def number_in_group(df: DataFrame, group: str, order: list[str], name: str, buckets: int = 512) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    A group may hold any share of the rows: it is dealt over ``buckets`` by a
    hash of ``order``, each bucket is numbered by itself and starts after the
    rows of the buckets before it.  ``order`` should tell rows apart; equal
    rows get consecutive numbers.  ``group`` must not hold nulls.
    """
    part, first = "_bucket", "_first"
    rows = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, part).count()
              .select(group, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first)))
    within = Window.partitionBy(group, part).orderBy(*order)
    return (rows.withColumn(name, F.row_number().over(within) - 1)
            .join(starts, [group, part])
            .withColumn(name, F.col(name) + F.col(first))
            .drop(part, first))


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path of a folder that executors share."""
    scheme, found, rest = uri.partition("://")
    if scheme in ("s3a", "s3n"):
        uri = f"s3://{rest}"
    elif not found:
        uri = f"file://{uri.removeprefix('file:')}"
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a file of a name that no other task attempt uses.

    A repeated attempt leaves a second file behind; readers open only the
    files named in the result of the attempt that counted.
    """
    storage, path = open_storage(folder)
    storage.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, storage.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    storage, path = open_storage(folder)
    return storage.open_input_file(f"{path}/{name}")


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal a list of files, small as it is, over as many tasks as it has files."""
    return files.repartitionByRange(max(1, files.count()), "file")
