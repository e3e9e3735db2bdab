"""Every stage's decisions reach the packed result. All texts and keys are made up for the test."""

import numpy as np

import corpus_pipeline
from skerry.llm import queries
from tests.llm.corpora import doc_table, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SHARED_PASSAGE = generate_text(30, 99)
CLEAN_TEXTS = {
    doc_id: generate_text(150 + 400 * (doc_id % 3), doc_id) for doc_id in range(10)
}


def write_tables(spark, data_dir, texts) -> str:
    docs = [(doc_id, text, "north", None, len(text or "")) for doc_id, text in texts]
    docs += [(30, "совсем другой язык", None, None, None)] * bool(texts)
    doc_table(spark, docs, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = doc_table(
        spark, [(1, SHARED_PASSAGE)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_empty_corpus_preserves_schema_until_packing(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    docs_df = doc_table(spark, [], SCHEMA)
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * 4
