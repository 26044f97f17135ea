"""The jobs' columns on small tables, and each stage of the pipeline on odd and empty ones."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from fieldsales.llm import jobs

COLUMNS = {
    jobs.document_simhashes: ["doc_id", "fingerprint", "component_id"],
    jobs.deduplicated_lines: ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    jobs.byte_bpe_round_trip: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    jobs.linked_embeddings: ["vec_id", "n_links", "component_id", "kept"],
    jobs.toxic_documents: ["doc_id", "held_out", "score", "predicted"],
    jobs.nearest_embeddings: ["query_id", "rank", "vec_id", "score"],
    jobs.indexed_tokens: ["doc_id", "start", "n_tokens", "ids_crc32"],
}


@pytest.fixture(scope="module")
def tables(spark, odd_rows, clashing_docs, no_docs, tmp_path_factory):
    """Two folders of made-up tables: one with the odd documents, one without any rows."""
    folders = {}
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(9)], "doc_id bigint, quality int, toxic int")
    vectors = np.random.default_rng(4).standard_normal((60, 8)).astype(np.float32).tolist()
    embeddings = spark.createDataFrame([*enumerate(vectors), (60, None)], "vec_id bigint, embedding array<float>")
    for name, docs in (("odd", clashing_docs), ("empty", no_docs)):
        folders[name] = str(tmp_path_factory.mktemp(name))
        rows = (lambda df: df) if name == "odd" else (lambda df: df.limit(0))
        for table, df in (("documents", docs), ("labels", rows(labels)), ("embeddings", rows(embeddings))):
            df.write.parquet(f"{folders[name]}/{table}.parquet")
    return folders


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_on_odd_and_empty_tables(spark, tables, job):
    found = job(spark, tables["odd"])
    assert found.columns[: len(COLUMNS[job])] == COLUMNS[job] and found.count() > 0
    assert job(spark, tables["empty"]).count() == 0


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_pipeline_stages(spark, tables, name):
    docs = jobs.documents(spark, tables[name])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables[name])
        assert kept.columns == columns and kept.count() <= docs.count()
    tokens = corpus_pipeline.run(spark, tables[name])
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert (tokens.count() > 0) == (name == "odd")
