"""Turn raw documents into token ids for training.

The stages reject documents of poor quality, keep one document of each group of
near-duplicates, cut passages that earlier documents have, repeat or thin out the
sources to their target weights, and encode what is left.  Each stage's result is
written as Parquet and read again as the next one's documents.  Stages that run
Python lower the number of rows that the session sends to its workers at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aquaqc.llm import host_rules, prefix_bpe, sentence_spans, simhash, source_mix
from aquaqc.llm.corpus import read_table, send_few_texts
from aquaqc.session import materialize


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a sound source."""
    return host_rules.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    send_few_texts(spark)
    return simhash.keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; a document of nothing else goes."""
    send_few_texts(spark)
    cleaned = sentence_spans.remove_repeated_passages(docs)
    return cleaned.where("trim(text) != ''")


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.repeat_by_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of them and of the text that they decode to."""
    send_few_texts(spark)
    return prefix_bpe.encoded_documents(docs, os.environ["TOKENIZER_DIR"], keep_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", mixture),
    ("token ids", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; starts the jobs of all but the last one."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
