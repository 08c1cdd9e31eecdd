"""The corpus pipeline keeps clean documents and their columns."""

from __future__ import annotations

import os

import pytest
from conftest import data_root

import corpus_pipeline


def test_stages_keep_columns(spark):
    tables = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    assert docs.count() > 700


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(-1, 1), (-2, 0)], [(1, 1), (2, 1)]])
def test_labels_that_tell_nothing_remove_nothing(spark, scratch, labels):
    """No labels, only NULLs, only unknown documents, only toxic ones."""
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(5)], "doc_id BIGINT, text STRING")
    assert corpus_pipeline.remove_toxic(spark, docs, scratch).count() == 5
