"""The pipeline's stages take effect and keep the columns of documents."""

from __future__ import annotations

import pytest

from chortle.sources.tables import read_table

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_run(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = read_table(spark, folder, "documents")
    rows, stages = docs.count(), corpus_pipeline.STAGES
    for name, stage in stages[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        left = docs.count()
        assert 0.3 * rows < left <= rows, name
        rows = left
    packed = stages[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == rows
