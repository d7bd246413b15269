"""The whole chain on the smallest tables."""

import os

import corpus_pipeline
from aquaqc.llm.corpus import read_table


def test_every_stage_keeps_the_columns_and_the_last_one_encodes(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
    encoded = corpus_pipeline.run(spark, tables)
    assert encoded.where("n_tokens > 0").count() == encoded.count() > 0
