"""The corpus operators applied to whole tables.

Every function takes the session and the folder of the tables ``documents``
(doc_id, text, lang, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality), and returns a DataFrame.
Tokenizer files are looked up in the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (decontamination, divergence, html_text, language, packing, quality, sharding, simhash,
                          token_counts, token_files, warc)
from postlens.llm.common import materialize, read_table
from postlens.llm.tokens import tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Capture time written to archives; the pages table has none.
CAPTURED = "1970-01-01T00:00:00Z"
SHARDS = 8


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents over eight equal shards by their id.

    ``grown_shard`` is the shard each would have if there were one more.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grown = sharding.rendezvous_shard(F.col("doc_id"), dict.fromkeys(range(SHARDS + 1), 1.0))
    placed = sharding.assign_shards(docs, dict.fromkeys(range(SHARDS), 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard"))


def held_out(key: str = "doc_id"):
    """A third of the documents, told by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from its text.

    Learns from the languages of two thirds of the documents; ``held_out``
    marks the rest, on which accuracy can be measured.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    filters = language.learn_filters(docs.where(~held_out()))
    return (language.identify_languages(docs, filters)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 4096."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=2, capacity=4096)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and unigram tokens of every document, to plan token budgets.

    The pieces are those of a public model; their weights are learned from the
    words of all documents.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = materialize(token_counts.count_words(docs).sortWithinPartitions("word"), "words")
    weights = token_counts.learn_weights(words, token_counts.ranked_pieces(tokenizer_file(PIECE_MODEL)))
    return token_counts.count_tokens(docs, weights)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal pages once, and read them back."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return warc.archive_pages(pages, CAPTURED).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most 2 bits,
    directly or through others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.simhash_components(docs, distance=2, shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by base rules and by rules learned from labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    return quality.judge_quality(docs, labels)


def stored_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents to seekable files and read them back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_files.store_tokens(docs, tokenizer_file(WORD_TOKENIZER), end_id=1)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words of all documents that also stand in benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    found = decontamination.find_contamination(docs, items, window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents by their words, language by language."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
