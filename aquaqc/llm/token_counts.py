"""Token counts without token ids.

A pre-token always becomes the same number of tokens.  A worker counts the
tokens of each distinct pre-token once, takes how often each occurs in a
document, and adds up the products; no list of ids is built.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import read_table, text_or_empty
from aquaqc.llm.pieces import LibraryEncoder, Memory, split_pieces, stretches

MODEL_TOKENS = 512


class TokenCounter:
    def __init__(self, path: str):
        self.encoder = LibraryEncoder(path)
        self.tokens = Memory(
            lambda part: sum(len(self.encoder.piece_ids(p)) for p in split_pieces(part)))

    def count(self, text: str) -> int:
        if self.encoder.has_added_token(text):
            return len(self.encoder.text_ids(text))
        return sum(times * self.tokens[part] for part, times in Counter(stretches(text)).items())


@cache
def worker_counter(path: str) -> TokenCounter:
    """One for each file and Python worker, so that what it remembers serves all of its tasks."""
    return TokenCounter(path)


def token_count(text: str | Column, path: str) -> Column:
    """Tokens of a text by the tokenizers file at ``path``; a null text has none."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(worker_counter(path).count).astype("int64")

    return count(text_or_empty(text))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's 512 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_TOKENS)
