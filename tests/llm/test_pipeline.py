"""The whole corpus pipeline on made-up documents."""

import os

import corpus_pipeline


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
