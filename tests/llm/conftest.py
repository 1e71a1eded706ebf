import os

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")

#: ``shard``, ``row``, ``hash`` and ``kept`` are also names that operators use.
SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("lang", StringType()), StructField("shard", StringType()),
                     StructField("row", StringType()), StructField("hash", StringType()),
                     StructField("kept", IntegerType())])
LONG = "the quick brown fox jumps over the lazy dog and runs away from it again " * 700
ODD_TEXTS = [None, "", " \n\t ", "...!!", "one", "One two", "Été à la plage, naïve café ΑΣ ς", "<|endoftext|> a b",
             "zero\x00byte \x1c control", "日本語のテキスト です", "same words here again and again " * 4,
             "same words here again and again " * 4, "SAME words here again and again " * 4, LONG, "á é"]


def make_docs(spark, texts, keys=None):
    """Documents made up for a test, with extra columns of clashing names."""
    keys = range(len(texts)) if keys is None else keys
    return spark.createDataFrame([(k, t, None, "x", None, "y", 0) for k, t in zip(keys, texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_docs(spark, ODD_TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])


@pytest.fixture(scope="session")
def tables(spark):
    from postlens.llm.common import read_table
    return lambda name, sf="sf0.001": read_table(spark, data_dir(sf), name)
