"""Check that each query returns every key in its source table and the columns that consumers rely on."""

import pytest

from tallygrid.llm import queries
from tallygrid.llm.defaults import read_table

QUERY_SPECS = {
    queries.feistel_pseudonyms: ("documents", "doc_id text n_replaced kinds"),
    queries.least_squares_packing: (
        "documents",
        "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    ),
    queries.url_template_filter: (
        "pages",
        "page_id host path rule verdict template purity",
    ),
    queries.embedding_near_dedup: ("embeddings", "vec_id n_links component_id kept"),
    queries.bpe_encode_decode: (
        "documents",
        "doc_id n_tokens ids_sha256 decoded_sha256",
    ),
    queries.minhash_near_dedup: ("documents", "doc_id n_shingles component_id kept"),
}


@pytest.mark.parametrize("query", QUERY_SPECS)
def test_query_returns_expected_columns_and_all_source_keys(spark, sample_dir, query):
    table, columns = QUERY_SPECS[query]
    result = query(spark, sample_dir).toArrow()
    key = columns.split()[0]
    assert result.column_names == columns.split()
    assert set(result[key].to_pylist()) == {
        row[key] for row in read_table(spark, sample_dir, table).collect()
    }
