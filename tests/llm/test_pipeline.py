"""The corpus pipeline over a test table: stages keep columns and take effect."""

from __future__ import annotations

import corpus_pipeline
from streamfeatures.sources.tables import read_table
from tests.conftest import data_dir, odd_dir


def test_stages(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        assert kept.schema.names == docs.schema.names, name
        assert kept.count() <= docs.count()


def test_run_on_odd_rows(spark):
    tokens = corpus_pipeline.run(spark, odd_dir())
    assert 0 < tokens.count() < read_table(spark, odd_dir(), "documents").count()
    assert tokens.where("size(token_ids) = 0").count() == 0
