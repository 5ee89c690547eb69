"""The whole pipeline over a small table."""

import os

import corpus_pipeline
from tessera.llm import decontaminate


def test_each_stage_works_on_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(result.columns)
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert result.where("text is null or n_chars <> length(text)").count() == 0
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    assert decontaminate.benchmark_overlaps(result, items).count() == 0
