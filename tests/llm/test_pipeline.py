"""The pipeline on small tables: every stage's decisions take effect."""

import os

import corpus_pipeline
from turnstile.sources.tables import read_table


def test_stages_on_small_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, folder)
        docs = read_table(spark, folder, "documents")
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).persist()
            assert 0 < docs.count() <= before, name
            before = docs.count()
            assert docs.columns[:len(columns)] == columns
        assert docs.where("text rlike '[a-z]@[a-z]'").count() == 0
        assert docs.where("taken < 1").count() == 0
