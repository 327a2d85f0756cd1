"""Tests comparing the built-in corpus queries with SQL or Python references on edge-case data."""

import zlib

import pytest

from skyledger.llm import queries
from tests.llm.corpus import assert_matches_corpus_sql, read_rows

SQL_BY_QUERY = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_corpus_sql(query(spark, corpus_dir), SQL_BY_QUERY[query], corpus_dir)


def test_all_documents_are_sharded_and_only_move_to_new_shard(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }
    rows = queries.document_shards(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.shard for row in rows} == set(range(40))
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert row.grown_shard in (row.shard, 40)
