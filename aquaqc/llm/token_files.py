"""Files of token ids for training, packed with Simple-8b.

A file is a Parquet file whose rows are blocks.  A block has whole documents:
their ids packed into words, where each document begins among them, and how many
ids the file has before the block, so any block can be read and decoded alone.
Files are in ascending order of ``doc_id``, as are the documents in them.  Spark
writes and commits the files, so they survive lost executors and may lie on any
storage that Spark reaches.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import read_table, text_or_empty
from aquaqc.llm.pieces import SPLIT_PATTERN, LibraryEncoder
from aquaqc.llm.simple8b import pack, unpack
from aquaqc.session import fresh_folder

END_OF_DOCUMENT = 0
BLOCK_IDS = 1 << 16
BLOCKS = "file int, before long, n_ids long, doc_ids array<long>, starts array<long>, words binary"


class IdEncoder:
    """Token ids as the tokenizers library gives them.

    The library reads the vocabulary and encodes texts with strings of added tokens.  For all
    others tiktoken merges the same vocabulary, whose ids are the order of its merges, at a
    fraction of the cost.
    """

    def __init__(self, path: str):
        self.encoder = LibraryEncoder(path)
        byte_of = {letter: byte for byte, letter in self.encoder.letters.items()}
        spelled = self.encoder.whole.get_vocab(with_added_tokens=False).items()
        self.merges = tiktoken.Encoding("tokens", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            bytes(map(byte_of.__getitem__, token)): i for token, i in spelled if byte_of.keys() >= set(token)})

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        has_added = self.encoder.has_added_token(text)
        return array("I", (self.encoder.text_ids if has_added else self.merges.encode_ordinary)(text)).tobytes()


@cache
def worker_encoder(path: str) -> IdEncoder:
    """One for each file and Python worker, so that what it remembers serves all of its tasks."""
    return IdEncoder(path)


def _block(file: int, before: int, doc_ids: list, texts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(texts), "<u4")
    starts = np.cumsum([0, *(len(t) // 4 for t in texts[:-1])])
    return {"file": file, "before": before, "n_ids": len(ids), "doc_ids": doc_ids, "starts": starts,
            "words": pack(ids)}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Write the ids of every document, each ended by id 0, to a new folder.

    A null text has only the end id.  Documents without an id come first, and
    documents that share one are in order of their texts.
    """
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, file = worker_encoder(tokenizer), TaskContext.get().partitionId()
        before, size, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield pd.DataFrame([_block(file, before, doc_ids, texts)])
                    before, size, doc_ids, texts = before + size, 0, [], []
        if doc_ids:
            yield pd.DataFrame([_block(file, before, doc_ids, texts)])

    ordered = (docs.select("doc_id", text_or_empty("text").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInPandas(blocks, BLOCKS).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files.

    ``start`` counts the ids of all documents before it and ``ids`` holds its own
    as little-endian unsigned 32-bit numbers.  The driver receives one total for
    each file.
    """
    stored = spark.read.schema(BLOCKS).parquet(folder)
    totals = stored.groupBy("file").agg(F.sum("n_ids").alias("n")).orderBy("file").collect()
    ends = np.cumsum([0, *(r["n"] for r in totals)]).tolist()
    first = {r["file"]: before for r, before in zip(totals, ends)}

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = unpack(b.words, b.n_ids).astype("<u4").tobytes()
                ends = [*b.starts[1:], b.n_ids]
                yield pd.DataFrame({
                    "doc_id": pd.array(b.doc_ids, "Int64") if None in b.doc_ids else b.doc_ids,
                    "start": b.starts + b.before + first[b.file],
                    "ids": [ids[4 * s:4 * e] for s, e in zip(b.starts, ends)]})

    return stored.mapInPandas(documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and give each document's place, length and checksum as read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_folder(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
