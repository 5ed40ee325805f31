"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_all_stages(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, "").cache()
        assert docs.columns == list(corpus_pipeline.COLUMNS) and 0 < docs.count() <= before, name
        assert stage(spark, docs.where("false"), "").count() == 0
    packed = corpus_pipeline.packed_sequences(spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
