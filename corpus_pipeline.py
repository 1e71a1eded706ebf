"""From raw documents to packed training sequences.

Each stage works on all rows that the stage before it kept, stored as Parquet
in the shared folder.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import decontamination, language, packing, quality, simhash
from postlens.llm.common import materialize, read_table
from postlens.llm.queries import WORD_TOKENIZER
from postlens.llm.tokens import tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and low-quality texts by rules learned from labels."""
    return quality.drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that aren't in one of the languages of the corpus."""
    return language.drop_unknown_languages(docs, language.learn_filters(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents within 2 bits of each other's SimHash, keep the smallest id."""
    return simhash.drop_near_duplicates(docs, distance=2, shingle=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=2, capacity=4096)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
