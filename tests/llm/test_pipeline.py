"""The corpus pipeline: each stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_drop_what_they_reject(spark):
    folder = data_dir("sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept, docs = [documents.count()], documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == documents.columns
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4] > 0.5 * kept[0]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.columns == [*documents.columns, "token_ids"] and encoded.count() == kept[-1]
