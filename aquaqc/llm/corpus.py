"""Shared pieces of the corpus operators: table access and the definition of a word.

Identity of documents: a document is known by its ``doc_id``.  Where ids repeat,
the operators treat the rows that share an id as one document, and say so.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space separates words; any other character belongs to a word.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
PART = 256  # rows that a Python worker works on at once


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def spare_name(docs: DataFrame, name: str) -> str:
    """The name, or a longer one if the documents have a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def split_words(text: Column) -> Column:
    """The words of a text as an array; empty for a text without words."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def send_few_texts(spark: SparkSession, most: int = 1000) -> None:
    """Let this session send Python workers at most so many rows at once.

    Spark's default of 10,000 suits short rows; as many whole texts would fill
    the memory of the worker and of the executor that sends them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", most)


def in_parts(batches: Iterator[pd.Series | tuple[pd.Series, ...]]) -> Iterator[tuple[pd.Series, ...]]:
    """The columns that a Python worker receives, a few rows at a time.

    Spark sends thousands of whole texts at once.  With results given back in
    small parts, a worker holds that input once and little more.  Arrow would
    also keep the memory of earlier batches, which other stages need.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        columns = batch if isinstance(batch, tuple) else (batch,)
        for at in range(0, len(columns[0]), PART):
            yield tuple(c.iloc[at:at + PART] for c in columns)
