"""Test that each pipeline stage is applied to the output of the previous stage."""

import os
from itertools import pairwise

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from degreewatch.llm.piece_sampling import DEFAULT_MODEL_NAME
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_df,
    with_clashing_columns,
)


def test_pipeline_end_to_end_on_sample_data(spark, sample_dir, tmp_path):
    tokenized_rows = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    paths = [
        f"{sample_dir}/documents.parquet",
        *(tmp_path / name for name, _ in corpus_pipeline.STAGES),
    ]
    tables = [pq.read_table(path) for path in paths[:-1]]
    assert all(table.column_names == tables[0].column_names for table in tables)
    ids_by_stage = [set(table["doc_id"].to_pylist()) for table in tables]
    assert all(after < before for before, after in pairwise(ids_by_stage[:4]))
    assert ids_by_stage[3] == ids_by_stage[4] and len(ids_by_stage[4]) > 0.7 * len(
        ids_by_stage[0]
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    misclassified = [
        row for row in labels if row["toxic"] == (row["doc_id"] in ids_by_stage[1])
    ]
    assert len(misclassified) <= 0.02 * len(labels)
    assert len(set(tables[2]["text"].to_pylist())) == len(ids_by_stage[2])
    redacted = {row["doc_id"]: row for row in tables[4].to_pylist()}
    assert any("[REDACTED]" in row["text"] for row in redacted.values())
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    )
    decoded = {row.doc_id: tokenizer.decode(row.piece_ids) for row in tokenized_rows}
    assert decoded == {doc_id: row["text"] for doc_id, row in redacted.items()}


def test_every_stage_handles_edge_case_rows(spark, sample_dir):
    duplicate = (2, "the same row", "en", "web", 12)
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        duplicate,
        duplicate,
        (3, "of the " * 10**5, "", "", None),
    ]
    edge_case_df = with_clashing_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA)
    ).withColumn("score", lit(1))
    results = [
        stage(spark, edge_case_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [len(result.collect()) for result in results] == [5, 4, 5, 5, 5]
    assert all(result.dtypes == edge_case_df.dtypes for result in results[:-1])


def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents(spark, []), sample_dir).collect() == []
