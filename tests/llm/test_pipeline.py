import corpus_pipeline

from postlens.llm import queries

from tests.conftest import data_dir


def test_stages_keep_columns_and_only_drop_rows(spark, tables):
    docs = tables("documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir())
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
        docs = kept
    packed = corpus_pipeline.run(spark, data_dir())
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}


def test_queries_return_every_row(spark, tables):
    docs, pages = tables("documents").count(), tables("pages").count()
    for query in (queries.sharded_documents, queries.document_languages, queries.near_duplicate_documents,
                  queries.judged_documents, queries.stored_token_files, queries.contaminated_documents,
                  queries.document_token_counts):
        assert query(spark, data_dir()).select("doc_id").distinct().count() == docs
    for query in (queries.archived_pages, queries.page_texts):
        assert query(spark, data_dir()).select("page_id").distinct().count() == pages
